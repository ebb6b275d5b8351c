"""Near-duplicate line removal using an exact set-similarity join.

Implements PPJoin (Xiao, Wang, Lin and Yu, 2008) using only built-in Spark functions:

1. Count word frequencies over the corpus and sort each line's words by ascending frequency.
2. Deduplicate identical lines into a single word set.
3. Index each set by its *prefix*: enough of its rarest words that any match must share one.
4. Split oversized posting lists by the next word that a match shares, repeating as needed.
5. Self-join each posting list, applying the *length* and *positional* filters and a bitmap filter
   (Sandes, Teodoro and Melo, 2017).
6. Join the remaining candidates back to their words and verify their Jaccard similarity.

The filters use one hash per distinct word. Words with the same hash still count as separate words,
so a collision can add a candidate but never causes a false negative.

One earlier match is enough to remove a line. Joins that could hit a large cluster of similar lines
are therefore semi joins, which stop at the first match and emit no pairs. Such a cluster cannot be
split by words, so it is verified in chunks, and only the few lines with no match in their own chunk
are compared against the other chunks.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import (
    MeasuredCheckpoint,
    CheckpointScope,
    cached,
    checkpoint_with_metrics,
    configured,
    eager_shuffle_cleanup,
)
from millrace.functions.columns import any_of, let, named
from millrace.llm.corpus import (
    to_exact_fraction,
    select_texts_with_hash,
    join_doc_results,
)
from millrace.operators.joins import aggregate_for_skew_join
from millrace.operators.unions import union_all

# Sort key for lines. The text hash distinguishes rows that share a document id.
_LINE_KEY_COLUMNS = ("doc_id", "text_hash", "line_no")
# Two hashes identify a line. Candidates use only the first, since they are verified later.
_DIGEST_COLUMNS = ("set_id", "set_check")
_SKETCH_COLUMNS = ("size", "folded", "high")
# A 64-bit bitmap is selective enough for sets with fewer words than this.
_WIDE_BITMAP_MIN_SIZE = 72

# Posting lists up to this length are expanded into pairs; longer ones are verified as a block.
_SHORT_POSTING_LIST_LENGTH = 16
# Bitmaps saturate on long lines, so require one extra shared prefix word per 2**6 words.
_WITNESS_BITS, _MOST_WITNESSES = 6, 4
# Maximum words in a posting list key, and the cost (in postings) of sending a set to a chunk.
_MOST_KEY_WORDS, _POSTINGS_PER_SET = 4, 16
# A prefix word packs its frequency level (a signed 6-bit integer) above its hash bits.
_HASH_BITS, _LEVEL_ZERO = 26, 32

# Intermediate tables hold hashes, which gain nothing from encoding or data-skipping statistics. The
# word counters should fit in the aggregation's fast hash map, stored as plain arrays.
_LINE_DEDUP_CONF = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    counter_bits: int = 18,
    longest_list: int = 1024,
) -> DataFrame:
    """Remove every line whose Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on ``\\n`` and compared as sets of lowercased words delimited by ASCII
    whitespace. They are ordered by ``key`` (nulls first), then by line number. An earlier line
    counts as a match even if it is itself removed.

    Returns every row of ``docs`` with those lines removed from ``text``, plus ``n_lines`` (the
    original count) and ``removed_lines`` (zero-based line numbers), overwriting any columns with
    those names. Lines without words are always kept. Null text stays null and has no lines.
    Duplicate rows count as one document and get the same result; different texts that share an id
    are ordered by hash. Texts and lines are never truncated, and empty input gives empty output.

    Word frequencies are counted in ``2**counter_bits`` hash buckets, which are sent to every task.
    At most about ``longest_list`` lines share a join key. Neither setting affects the result.
    """
    spark = docs.sparkSession
    corpus = select_texts_with_hash(docs, key, text)
    jaccard = _JaccardBounds(to_exact_fraction(threshold))
    with eager_shuffle_cleanup(spark), configured(
        spark, _LINE_DEDUP_CONF
    ), CheckpointScope(spark) as scratch:
        removals = _find_duplicate_lines(
            corpus, jaccard, counter_bits, longest_list, scratch
        )

    lines = F.split(named(text), "\n")
    removed_lines = F.col("removed_lines")
    with_line_counts = docs.withColumn(
        "n_lines", F.coalesce(F.array_size(lines), F.lit(0))
    )
    return join_doc_results(with_line_counts, removals, key, text).withColumns(
        {
            text: F.when(removed_lines.isNull(), named(text)).otherwise(
                _remove_lines(lines, removed_lines)
            ),
            "removed_lines": F.coalesce(removed_lines, F.array()),
        }
    )


@dataclass(frozen=True)
class _JaccardBounds:
    """Integer size and overlap bounds derived from a Jaccard similarity threshold."""

    threshold: Fraction

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes that share ``overlap`` words meet the threshold."""
        return (
            self._worth(overlap)
            >= (size + other_size).cast("bigint") * self.threshold.numerator
        )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's words that can be missing from a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.floor(
            size.cast("bigint") * (denominator - numerator) / denominator
        ).cast("int")

    def largest_match(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match with only ``overlap`` shared words."""
        return F.floor(self._worth(overlap) / self.threshold.numerator) - size

    def _worth(self, overlap: Column) -> Column:
        return overlap.cast("bigint") * sum(self.threshold.as_integer_ratio())


def _find_duplicate_lines(
    corpus: DataFrame,
    jaccard: _JaccardBounds,
    counter_bits: int,
    longest: int,
    scratch: CheckpointScope,
) -> MeasuredCheckpoint:
    """Return the numbers of the lines that match an earlier line, per affected document."""
    with cached(_hash_lines(corpus), on_disk=True) as all_lines:
        lines = all_lines.filter(F.size("hashes") > 0)
        word_freqs = scratch.keep(_word_frequencies(lines, counter_bits)).rows
        sets = scratch.keep(
            _build_distinct_sets(lines, word_freqs, counter_bits, jaccard)
        ).rows
        sets = sets.withColumn("place", F.struct(*_LINE_KEY_COLUMNS))
        repeated_sets = scratch.keep(
            sets.filter("lines > 1").select(*_DIGEST_COLUMNS, "place")
        ).for_join()
        exact_duplicates = lines.join(repeated_sets, list(_DIGEST_COLUMNS)).filter(
            F.struct(*_LINE_KEY_COLUMNS) != F.col("place")
        )
        exact_duplicates = scratch.keep(
            exact_duplicates.select(*_LINE_KEY_COLUMNS)
        ).rows

    postings, unsplit_blocks = _bounded_lists(
        _build_postings(sets, jaccard), longest, scratch
    )
    candidates = scratch.keep(
        _self_join(postings, _is_candidate_pair(jaccard), "semi")
    ).rows
    blocks = scratch.keep(
        union_all(
            [_build_candidate_blocks(candidates, jaccard, scratch), *unsplit_blocks]
        ).distinct()
    )
    members = _with_lines(
        corpus, sets.join(blocks.for_join(), "set_id", "semi"), scratch
    )
    near_duplicates = _verify_candidates(
        scratch.keep(members).rows, blocks, jaccard, longest, scratch
    )

    duplicates = exact_duplicates.union(near_duplicates.select("place.*"))
    removed_lines = F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    return checkpoint_with_metrics(
        duplicates.groupBy("doc_id", "text_hash").agg(removed_lines)
    )


def _self_join(rows: DataFrame, condition: Column, how: str) -> DataFrame:
    return rows.alias("a").join(rows.alias("b"), condition, how)


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace ASCII whitespace other than newlines with spaces."""
    text_bytes = text.cast("binary")
    has_other_whitespace = any_of(
        F.contains(text_bytes, F.lit(char.encode())) for char in "\t\v\f\r"
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(text, r"[\s&&[^\n]]", " ")
    ).otherwise(text)
    return F.lower(normalized)


def _hash_lines(corpus: DataFrame) -> DataFrame:
    """Return each line's key, its digest and the hashes of its distinct words."""
    numbered_lines = F.posexplode(F.split(_normalize_text(F.col("text")), "\n")).alias(
        "line_no", "line"
    )
    hashes = F.transform(_distinct_words(F.col("line")), lambda word: F.hash(word))
    return corpus.select("doc_id", "text_hash", numbered_lines).select(
        *_LINE_KEY_COLUMNS,
        F.xxhash64("line").alias("set_id"),
        F.xxhash64(F.lit(1), "line").alias("set_check"),
        hashes.alias("hashes"),
    )


def _distinct_words(line: Column) -> Column:
    return F.array_except(F.split(line, " "), F.lit([""]))


def _word_frequencies(lines: DataFrame, counter_bits: int) -> DataFrame:
    """Return one row with an array of log-scaled bucket counts, each stored in the top six bits.

    Every bucket starts at one. The ones are added after counting, since a union with the raw words
    would break whole-stage codegen before the aggregation and materialize a row per word.
    """
    hashes = lines.select(F.explode("hashes").alias("hash"))
    observed = hashes.groupBy(
        F.col("hash").bitwiseAND(2**counter_bits - 1).alias("cell")
    ).count()
    ones = lines.sparkSession.range(2**counter_bits).withColumn("count", F.lit(1))
    counts = observed.union(ones).groupBy("cell").agg(F.sum("count").alias("count"))
    packed = F.shiftleft("cell", 6) + F.least(F.floor(F.log2("count") * 2), F.lit(63))
    sorted_buckets = F.sort_array(F.collect_list(packed))
    levels = F.transform(
        sorted_buckets,
        lambda bucket: F.shiftleft((bucket % 64 - _LEVEL_ZERO).cast("int"), _HASH_BITS),
    )
    return counts.agg(levels.alias("levels"))


def _build_distinct_sets(
    lines: DataFrame, word_freqs: DataFrame, counter_bits: int, jaccard: _JaccardBounds
) -> DataFrame:
    """Return each distinct set with its size, bitmap, prefix, first occurrence and line count.

    Each word toggles one of 128 bits, so the Hamming distance between two bitmaps is a lower bound
    on the number of differing words. ``high`` holds the upper 64 bits (large sets only), and
    ``folded`` is the XOR of both halves.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def toggle_bit(bitmap: Column, word_hash: Column) -> Column:
        return bitmap.bitwiseXOR(F.call_function("shiftleft", one, word_hash))

    def toggle_high_bit(bitmap: Column, word_hash: Column) -> Column:
        return F.call_function(
            "if", word_hash < 0, toggle_bit(bitmap, word_hash), bitmap
        )

    def to_sort_key(word_hash: Column) -> Column:
        level = F.col("levels")[word_hash.bitwiseAND(2**counter_bits - 1)]
        return F.coalesce(level, F.lit(0)).bitwiseOR(F.shiftrightunsigned(word_hash, 6))

    size = F.size("hashes")
    sorted_words = F.sort_array(F.transform("hashes", to_sort_key))
    sketches = lines.withColumn("levels", word_freqs.scalar()).select(
        *_DIGEST_COLUMNS,
        *_LINE_KEY_COLUMNS,
        size.alias("size"),
        F.aggregate("hashes", zero, toggle_bit).alias("folded"),
        F.when(
            size >= _WIDE_BITMAP_MIN_SIZE, F.aggregate("hashes", zero, toggle_high_bit)
        ).alias("high"),
        F.slice(
            sorted_words, 1, _prefix_length(size, jaccard) + _MOST_KEY_WORDS - 1
        ).alias("prefix"),
    )
    first_occurrence = F.min(
        F.struct(*_LINE_KEY_COLUMNS, *_SKETCH_COLUMNS, "prefix")
    ).alias("first")
    sets = sketches.groupBy(*_DIGEST_COLUMNS).agg(
        first_occurrence, F.count("*").alias("lines")
    )
    return sets.select(*_DIGEST_COLUMNS, "first.*", "lines")


def _build_postings(sets: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Build one posting per set, prefix word and size class in which a match is possible.

    Two sets join in the size class of the larger one, so the join key covers most of the length
    filter. Only a set's first few words can start a match with a larger set, so few postings are
    replicated. ``reach`` is the exclusive end of the indexed positions, and ``prefix_from`` is the
    position at which ``prefix`` starts.
    """
    size = F.col("size")
    sets = sets.select(
        "set_id",
        *_SKETCH_COLUMNS,
        "prefix",
        _prefix_length(size, jaccard).alias("reach"),
    )
    prefix_words = F.posexplode_outer(F.slice("prefix", 1, F.col("reach")))
    max_overlap = F.least(
        size - F.col("position") + _min_prefix_overlap(size) - 1, size
    )
    max_match_size = F.greatest(jaccard.largest_match(size, max_overlap), size)
    size_classes = F.sequence(_size_class(size), _size_class(max_match_size))
    words = sets.select(
        "*", F.lit(0).alias("prefix_from"), prefix_words.alias("position", "word")
    )
    postings = words.withColumn("size_class", F.explode(size_classes))
    return postings.withColumn("token", F.hash("word", "size_class"))


def _bounded_lists(
    postings: DataFrame, longest: int, scratch: CheckpointScope
) -> tuple[DataFrame, list[DataFrame]]:
    """Return postings in lists of at most ``longest`` sets, plus blocks for lists left oversized.

    An oversized list is split unless splitting costs more than verifying it, the previous split
    failed to halve it, or its sets mostly share the same next word, as near-duplicates do. Only
    sufficiently frequent words can have oversized lists, so other words are not checked.
    """
    is_frequent = F.shiftright("word", _HASH_BITS) + _LEVEL_ZERO >= int(
        2 * math.log2(longest)
    )
    pending = postings.filter(is_frequent).withColumn(
        "split_from", F.lit(None).cast("bigint")
    )
    bounded = [_select_join_columns(postings.filter(~is_frequent), 1)]
    unsplit_blocks = []
    for key_length in range(1, _MOST_KEY_WORDS + 1):
        long_lists = scratch.keep(
            _find_long_posting_lists(pending, longest, key_length < _MOST_KEY_WORDS)
        )
        if not long_lists.count:
            bounded.append(_select_join_columns(pending, key_length))
            break
        bounded.append(
            _select_join_columns(
                pending.join(long_lists.for_join(), "token", "anti"), key_length
            )
        )
        oversized = scratch.keep(
            _with_next_words(pending.join(long_lists.for_join(), "token"))
        ).rows
        splittable = scratch.keep(
            _find_splittable_lists(oversized.filter(F.isnotnull("next_words")), longest)
        )
        unsplit_blocks.append(
            oversized.join(splittable.for_join(), "token", "anti").select(
                "block", "set_id"
            )
        )
        if not splittable.count:
            break
        pending = _extend_posting_keys(
            oversized.join(splittable.for_join(), "token", "semi")
        )
    return (
        union_all(bounded) if unsplit_blocks else _select_join_columns(postings, 1)
    ), unsplit_blocks


def _find_long_posting_lists(
    postings: DataFrame, longest: int, allow_split: bool
) -> DataFrame:
    """Return ``length``, ``block`` and a ``split`` flag for each list of over ``longest`` sets."""
    length = F.count("*")
    num_branches = F.sum(F.col("reach") - F.col("position"))
    was_halved = F.coalesce(2 * length <= F.max("split_from"), F.lit(True))
    is_split_cheaper = num_branches / length <= _POSTINGS_PER_SET * length / longest
    list_stats = postings.groupBy("token").agg(
        length.alias("length"),
        F.min("set_id").alias("block"),
        (was_halved & is_split_cheaper & F.lit(allow_split)).alias("split"),
    )
    return list_stats.filter(F.col("length") > longest)


def _with_next_words(postings: DataFrame) -> DataFrame:
    """Replace the prefix with its words after the indexed one, or null unless ``split`` is set."""
    offset = F.col("position") + 1 - F.col("prefix_from")
    next_words = F.when(F.col("split"), F.slice("prefix", offset + 1, F.size("prefix")))
    columns = (
        "set_id",
        *_SKETCH_COLUMNS,
        "reach",
        "position",
        "token",
        "length",
        "block",
    )
    return postings.select(*columns, next_words.alias("next_words"))


def _find_splittable_lists(postings: DataFrame, longest: int) -> DataFrame:
    """Find lists where at least half the sets, or over ``longest``, differ from the most common next word."""
    next_word_counts = postings.groupBy(
        "token", "length", F.get("next_words", 0)
    ).count()
    list_stats = next_word_counts.groupBy("token", "length").agg(
        F.expr("length - max(count) AS others")
    )
    return list_stats.filter(f"2 * others >= length OR others > {longest}").select(
        "token"
    )


def _extend_posting_keys(postings: DataFrame) -> DataFrame:
    """Extend each posting's key with every word that could be the next one shared with a match.

    That word is at most one position past the previously indexed range. If the set ends earlier,
    the resulting null also forms a key, which joins sets that share no further words.
    """
    next_position = F.col("position") + 1
    exploded = postings.select(
        "set_id",
        *_SKETCH_COLUMNS,
        "token",
        F.col("next_words").alias("prefix"),
        next_position.alias("prefix_from"),
        (F.col("reach") + 1).alias("reach"),
        F.col("length").alias("split_from"),
        F.explode(F.sequence(next_position, "reach")).alias("position"),
    )
    word = F.get("prefix", F.col("position") - F.col("prefix_from"))
    return exploded.withColumn("token", F.hash("token", word))


def _select_join_columns(postings: DataFrame, key_length: int) -> DataFrame:
    """Select the self-join columns. ``extent`` packs the set size and maximum possible overlap."""
    size = F.col("size")
    extent = F.shiftleft(size.cast("bigint"), 32) + (
        size - F.col("position") + key_length - 1
    )
    return postings.select("set_id", "folded", "high", extent.alias("extent"), "token")


def _prefix_length(size: Column, jaccard: _JaccardBounds) -> Column:
    return jaccard.spare(size) + _min_prefix_overlap(size)


def _posting_set_size(side: str) -> Column:
    return F.shiftright(f"{side}.extent", 32)


def _size_class(size: Column) -> Column:
    """Bucket a set size on a log scale, with two classes per doubling."""
    return (F.log2(size) * 2).cast("int")


def _min_prefix_overlap(size: Column) -> Column:
    """Return how many prefix words a set must share with a match of equal or greater size."""
    return F.least(F.shiftright(size, _WITNESS_BITS) + 1, F.lit(_MOST_WITNESSES))


def _passes_bitmap_and_length_filters(
    jaccard: _JaccardBounds, size: Column, other_size: Column
) -> Column:
    """Return whether sets ``a`` and ``b``, of these sizes, pass the bitmap and length filters."""
    high_diff = F.expr("coalesce(a.high ^ b.high, 0)")
    folded_diff = F.expr("a.folded ^ b.folded")
    hamming_distance = F.bit_count(high_diff) + F.bit_count(
        high_diff.bitwiseXOR(folded_diff)
    )
    max_overlap = F.shiftright(size + other_size - hamming_distance, 1)
    return jaccard.reached(max_overlap, size, other_size) & jaccard.reached(
        F.least(size, other_size), size, other_size
    )


def _is_candidate_pair(jaccard: _JaccardBounds) -> Column:
    """Return whether postings ``a`` and ``b`` could be one of a match's first shared words."""
    size = _posting_set_size("a")
    other_size = _posting_set_size("b")
    remaining_overlap = F.least(
        *(F.col(f"{side}.extent").bitwiseAND(2**32 - 1) for side in "ab")
    )
    max_overlap = remaining_overlap + _min_prefix_overlap(F.least(size, other_size)) - 1
    return (
        F.expr("a.token = b.token")
        & _passes_bitmap_and_length_filters(jaccard, size, other_size)
        & jaccard.reached(max_overlap, size, other_size)
        & F.expr("a.set_id != b.set_id")
    )


def _build_candidate_blocks(
    postings: DataFrame, jaccard: _JaccardBounds, scratch: CheckpointScope
) -> DataFrame:
    """Return (``block``, ``set_id``) rows such that any two matching sets share a block."""
    list_stats = postings.groupBy("token").agg(
        F.count("*").alias("n"), F.min("set_id").alias("block")
    )
    long_lists = scratch.keep(
        list_stats.filter(F.col("n") > _SHORT_POSTING_LIST_LENGTH)
    ).for_join()
    long_list_blocks = postings.join(long_lists, "token").select("block", "set_id")

    short_list_postings = postings.join(long_lists, "token", "anti")
    joined = _self_join(
        short_list_postings,
        _is_candidate_pair(jaccard) & F.expr("a.set_id < b.set_id"),
        "inner",
    )
    pairs = joined.groupBy(
        F.col("a.set_id").alias("block"),
        F.col("b.set_id").alias("other"),
        _min_prefix_overlap(
            F.least(_posting_set_size("a"), _posting_set_size("b"))
        ).alias("needed"),
    ).count()
    pair_blocks = pairs.filter("count >= needed").select(
        "block", F.explode(F.array("block", "other"))
    )
    return long_list_blocks.union(pair_blocks)


def _with_lines(
    corpus: DataFrame, sets: DataFrame, scratch: CheckpointScope
) -> DataFrame:
    """Join each set back to the corpus to add the normalized ``line`` at its ``place``."""
    by_document = sets.groupBy("place.doc_id", "place.text_hash")
    doc_sets = by_document.agg(
        F.collect_list(F.struct("set_id", "place", *_SKETCH_COLUMNS)).alias("sets")
    )
    doc_sets = scratch.keep(doc_sets).for_join()
    same_doc = corpus.doc_id.eqNullSafe(doc_sets.doc_id) & (
        corpus.text_hash == doc_sets.text_hash
    )

    def attach_lines(lines: Column) -> Column:
        return F.transform(
            "sets", lambda entry: entry.withField("line", lines[entry.place.line_no])
        )

    sets_with_lines = corpus.join(doc_sets, same_doc).select(
        F.inline(let(F.split(corpus.text, "\n"), attach_lines))
    )
    return sets_with_lines.withColumn("line", _normalize_text(F.col("line"))).distinct()


def _verify_candidates(
    members: DataFrame,
    blocks: MeasuredCheckpoint,
    jaccard: _JaccardBounds,
    longest: int,
    scratch: CheckpointScope,
) -> DataFrame:
    """Return the ``place`` of each set that matches an earlier set in the same block."""

    def count_chunks(rows: DataFrame, count_col: str) -> DataFrame:
        return aggregate_for_skew_join(
            rows, ["block"], F.ceil(F.count("*") / longest).alias(count_col)
        )

    def assign_salt(count_col: str) -> Column:
        return F.pmod("set_id", F.coalesce(count_col, F.lit(1)))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    large_blocks = scratch.keep(
        count_chunks(blocks.rows, "chunks").filter("chunks > 1")
    )
    block_members = members.join(blocks.for_join(), "set_id").join(
        large_blocks.for_join(), "block", "left"
    )
    sets = block_members.withColumn("words", _distinct_words(F.col("line"))).drop(
        "line"
    )
    chunked = sets.withColumn("chunk", assign_salt("chunks"))
    matches_earlier = _matches_earlier_set(jaccard)
    matched = _self_join(chunked, matches_earlier, "semi").select("place")
    if not large_blocks.count:
        return matched

    in_chunk_matches = scratch.keep(matched)
    unmatched = sets.filter("chunks > 1").join(
        in_chunk_matches.for_join(), "place", "anti"
    )
    part_counts = scratch.keep(count_chunks(unmatched, "parts")).for_join()
    probes = unmatched.join(part_counts, "block").withColumn(
        "chunk", explode_salts("chunks")
    )
    targets = (
        chunked.join(part_counts, "block")
        .withColumn("part", explode_salts("parts"))
        .hint("merge")
    )
    salted_probes = probes.withColumn("part", assign_salt("parts")).alias("a")
    cross_chunk_matches = salted_probes.join(
        targets.alias("b"), F.expr("a.part = b.part") & matches_earlier, "semi"
    )
    return in_chunk_matches.rows.union(cross_chunk_matches.select("place"))


def _matches_earlier_set(jaccard: _JaccardBounds) -> Column:
    """Return whether set ``a`` matches an earlier set ``b`` in the same block and chunk."""
    size = F.col("a.size")
    other_size = F.col("b.size")
    meets_threshold = jaccard.reached(
        F.size(F.array_intersect("a.words", "b.words")), size, other_size
    )
    is_earlier_in_chunk = F.expr(
        "a.block = b.block AND a.chunk = b.chunk AND b.place < a.place"
    )
    return (
        is_earlier_in_chunk
        & _passes_bitmap_and_length_filters(jaccard, size, other_size)
        & meets_threshold
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Rebuild the text from ``lines``, omitting those at ``line_numbers``."""

    def join_remaining(all_lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: all_lines[line_no]), "\n"
        )

    return let(lines, join_remaining)
