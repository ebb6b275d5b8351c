"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each set by every (coordinate, value) of its signature and count the posting list sizes.
3. Apply prefix filtering. A pair needs ``min_collisions`` matching coordinates, so each set keeps
   only its shortest posting lists (its *prefix*), which excludes most boilerplate.
4. Group prefix lists with the same minimum set ID into a *block*. Split blocks into bounded-size
   tiles, where collisions are counted and edges are verified on the full sets (``minhash.Tile``).
5. Compute connected components from the edges.

Each chunk of a block is first compared with the block's leader, which resolves a cluster of highly
similar documents in linear time. Some blocks remain *unresolved*, such as templated pages that
collide often without being near duplicates. To avoid comparing all pairs of chunks, these blocks
are refined with an exact prefix filter on their shingles (Xiao, Wang, Lin and Yu, 2008), and only
sets that could still merge with another component are compared. No edges are lost, and each task
processes at most two chunks.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from millrace.execution import (
    MeasuredCheckpoint,
    CheckpointScope,
    checkpoint,
    checkpoint_with_metrics,
    eager_shuffle_cleanup,
)
from millrace.functions.numbers import floor_divide
from millrace.llm.batches import (
    list_array,
    limit_arrow_batch_bytes,
    slice_text_batches,
    get_utf8_texts,
)
from millrace.llm.components import connected_components
from millrace.llm.corpus import select_texts_with_hash, drop_matched_docs
from millrace.llm.minhash import MinHash, Tile
from millrace.llm.shingles import shingle_hashes
from millrace.operators.joins import aggregate_for_skew_join

_EDGE_SCHEMA = pa.schema({"label": pa.int64(), "merged": pa.int64()})


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    chunk_values: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    ``component_id`` is the minimum ID among transitively connected near duplicates, and only the
    document with that ID is marked ``kept``. Text that is null or has no words has no shingles and
    matches nothing. Duplicate rows get the same result, and different texts that share an ID are
    evaluated separately. A row with a null ID can connect other rows, but is kept only if all IDs
    in its component are null. Other columns are dropped, and empty input produces empty output.

    Each chunk holds about ``chunk_values`` shingles and signature values, or a single longer text.
    This bounds per-task memory and does not affect the result.
    """
    spark = docs.sparkSession
    corpus = select_texts_with_hash(docs, key, text)
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark), CheckpointScope(
        spark
    ) as scope:
        signatures = scope.keep(_compute_signatures(corpus, minhash)).rows
        sets = scope.keep(_build_distinct_sets(signatures)).rows
        blocks = scope.keep(
            _build_candidate_blocks(
                scope.keep(_build_prefix_postings(sets, minhash, scope)).rows
            )
        )
        texts = scope.keep(_get_candidate_texts(corpus, sets, blocks, scope)).rows
        weights = sets.select(
            "set_id", (F.col("n_shingles") + minhash.coordinates).alias("weight")
        )
        members = weights.join(blocks.for_join(), "set_id")
        components = _find_components(members, texts, minhash, chunk_values, scope)
        return checkpoint(_assign_component_ids(signatures, sets, components))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` marks as kept, unchanged."""
    groups = find_near_duplicate_groups(docs, minhash, key=key, text=text)
    duplicates = checkpoint_with_metrics(
        groups.filter("NOT kept").select("doc_id", "text_hash")
    )
    return drop_matched_docs(docs, duplicates, key, text)


def _compute_signatures(corpus: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace each row's text with the size, digest and signature of its shingle set."""

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = [
                shingle_hashes(text, minhash.shingle_words)
                for text in get_utf8_texts(batch)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in sets],
                    "signature": list_array(
                        [minhash.signature(shingles) for shingles in sets]
                    ),
                }
            )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, signature array<long>"
    return corpus.mapInArrow(minhash_batches, schema)


def _build_distinct_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``set_id`` and its lowest-ID document."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "signature")
    )
    sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(first_doc.alias("first"))
    )
    set_id = F.monotonically_increasing_id().alias("set_id")
    return sets.select(set_id, "digest", "n_shingles", "first.*").drop("no_id")


def _build_prefix_postings(
    sets: DataFrame, minhash: MinHash, scope: CheckpointScope
) -> DataFrame:
    """Return each set's shared postings, excluding its ``min_collisions - 1`` longest lists."""
    postings = sets.select("set_id", F.explode("signature").alias("list"))
    shared_lists = scope.keep(postings.groupBy("list").count().filter("count > 1"))
    shared_postings = postings.join(shared_lists.rows, "list")
    by_length = F.sort_array(F.collect_list(F.struct("count", "list")))
    lists_by_set = shared_postings.groupBy("set_id").agg(
        by_length["list"].alias("lists")
    )
    prefix_length = F.size("lists") - minhash.min_collisions + 1
    prefix = F.slice("lists", 1, prefix_length)
    return lists_by_set.filter(prefix_length > 0).select(
        "set_id", F.explode(prefix).alias("list")
    )


def _build_candidate_blocks(prefixes: DataFrame) -> DataFrame:
    """Return (``block``, ``set_id``) rows, where ``block`` is the minimum set ID (the leader)."""
    list_stats = aggregate_for_skew_join(
        prefixes, ["list"], F.min("set_id").alias("block"), F.count("*").alias("sets")
    )
    return (
        prefixes.join(list_stats.filter("sets > 1"), "list")
        .select("block", "set_id")
        .distinct()
    )


def _get_candidate_texts(
    corpus: DataFrame,
    sets: DataFrame,
    blocks: MeasuredCheckpoint,
    scope: CheckpointScope,
) -> DataFrame:
    """Return a representative text for each set that belongs to a block."""
    candidate_sets = sets.join(blocks.for_join(), "set_id", "semi")
    lookup_keys = scope.keep(
        candidate_sets.select("set_id", "doc_id", "text_hash")
    ).for_join()
    join_condition = corpus.doc_id.eqNullSafe(lookup_keys.doc_id) & (
        corpus.text_hash == lookup_keys.text_hash
    )
    return corpus.join(lookup_keys, join_condition).select("set_id", "text").distinct()


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    chunk_values: int,
    scope: CheckpointScope,
) -> MeasuredCheckpoint:
    """Return the ``set_id`` and connected component ``label`` of each block member."""
    chunked = scope.keep(
        _assign_chunks(members, ["block"], chunk_values), most=F.max("chunks")
    )
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    assigned_chunks = F.when(F.col("set_id") == F.col("block"), all_chunks).otherwise(
        F.array("chunk")
    )
    members = chunked.rows.withColumn("label", F.col("set_id"))
    tiles = members.select(
        "set_id", "label", "block", F.explode(assigned_chunks).alias("tile")
    )
    members = _relabel_members(
        members, connected_components(_links(tiles, texts, minhash), scope)
    )

    if (chunked.figures["most"] or 1) > 1 and (
        unresolved := scope.keep(_find_unresolved_blocks(members))
    ).count:
        refined = scope.keep(_refine_blocks(unresolved, texts, minhash, scope))
        if refined.count:
            tiles = scope.keep(
                _build_cross_chunk_tiles(refined.rows, chunk_values, scope)
            ).rows
            edges = _links(tiles, texts, minhash)
            members = _relabel_members(members, connected_components(edges, scope))
    return scope.keep(members.select("set_id", "label").distinct())


def _find_unresolved_blocks(members: DataFrame) -> DataFrame:
    """Return the sets in multi-chunk blocks that still span more than one component."""
    multi_chunk = members.filter("chunks > 1")
    unresolved = aggregate_for_skew_join(
        multi_chunk, ["block"], F.expr("min(label) != max(label) AS mixed")
    ).filter("mixed")
    return (
        multi_chunk.join(unresolved, "block", "semi")
        .select("set_id", "label", "weight")
        .distinct()
    )


def _refine_blocks(
    unresolved: MeasuredCheckpoint,
    texts: DataFrame,
    minhash: MinHash,
    scope: CheckpointScope,
) -> DataFrame:
    """Build smaller blocks that still cover every near-duplicate pair with different labels.

    With shingles sorted by ascending frequency, near duplicates must share a prefix shingle. A
    shorter indexing prefix, flagged by ``host``, is sufficient for the smaller set. A shingle only
    generates candidates if it is in some set's indexing prefix, so documents with enough unique
    shingles are never compared.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = [
                shingle_hashes(text, minhash.shingle_words)
                for text in get_utf8_texts(batch)
            ]
            shingles = list_array([hashes.view("int64") for hashes in sets])
            yield pa.record_batch({"set_id": batch["set_id"], "shingles": shingles})

    def get_prefix_length(min_overlap: Fraction) -> Column:
        """Return the prefix length, in shared shingles, needed to detect this overlap ratio."""
        size = F.col("weight") - minhash.coordinates
        return (
            F.size("shared")
            + floor_divide(-size * min_overlap.numerator, min_overlap.denominator)
            + 1
        )

    unresolved_texts = texts.join(unresolved.for_join(), "set_id", "semi")
    sets = scope.keep(
        unresolved_texts.mapInArrow(
            shingle_batches, "set_id long, shingles array<long>"
        )
    ).rows
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    counts = scope.keep(postings.groupBy("shingle").count().filter("count > 1")).rows
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    sorted_shingles = (
        postings.join(counts, "shingle")
        .groupBy("set_id")
        .agg(by_frequency.alias("shared"))
    )

    prefix = F.slice(
        "shared", 1, F.greatest(get_prefix_length(minhash.share), F.lit(0)).cast("int")
    )
    index_prefix_length = get_prefix_length(
        2 * minhash.share / (1 + minhash.share)
    ).alias("hosted")
    prefix_postings = sorted_shingles.join(unresolved.for_join(), "set_id").select(
        *unresolved.rows.columns,
        index_prefix_length,
        F.posexplode(prefix).alias("position", "shingle"),
    )
    prefixes = scope.keep(
        prefix_postings.withColumn("host", F.expr("position < hosted"))
    ).rows
    list_stats = aggregate_for_skew_join(
        prefixes,
        ["shingle"],
        F.expr("min(set_id) FILTER (WHERE host) AS block"),
        F.expr("min(label) != max(label) AS mixed"),
    )
    candidates = prefixes.join(
        list_stats.filter("mixed AND block IS NOT NULL"), "shingle"
    )
    return candidates.groupBy("block", *unresolved.rows.columns).agg(
        F.bool_or("host").alias("host")
    )


def _assign_chunks(members: DataFrame, keys: list[str], chunk_values: int) -> DataFrame:
    """Hash each ``keys`` group into ``chunks`` buckets of bounded weight, indexed by ``chunk``."""
    num_chunks = F.least(F.ceil(F.sum("weight") / chunk_values), F.count("*")).alias(
        "chunks"
    )
    with_counts = members.join(aggregate_for_skew_join(members, keys, num_chunks), keys)
    return with_counts.withColumn(
        "chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks"))
    )


def _build_cross_chunk_tiles(
    members: DataFrame, chunk_values: int, scope: CheckpointScope
) -> DataFrame:
    """Build tiles that pair each block's outer side with every other member.

    Any missing edge has a ``host`` endpoint and an endpoint outside the largest component, so the
    smaller of those two groups is used as the outer side. Outer chunks are numbered first, and
    each tile is a pair of chunks whose first is an outer chunk.
    """
    component_sizes = members.groupBy("block", "label").agg(
        F.count("*").alias("sets"), F.count_if("host").alias("hosts")
    )
    block_stats = aggregate_for_skew_join(
        component_sizes,
        ["block"],
        F.expr("max(struct(sets, label)).label AS largest"),
        F.expr("sum(hosts) < sum(sets) - max(sets) AS few_hosts"),
    )
    outer_condition = F.expr("if(few_hosts, host, label != largest)")
    flagged = members.join(block_stats, "block").withColumn("outside", outer_condition)
    chunked = scope.keep(
        _assign_chunks(flagged, ["block", "outside"], chunk_values)
    ).rows
    chunk_counts = aggregate_for_skew_join(
        chunked,
        ["block"],
        F.max(F.when(F.col("outside"), F.col("chunks"))).alias("outer"),
        F.max(F.when(~F.col("outside"), F.col("chunks"))).alias("inner"),
    )
    num_outer = F.col("outer")
    is_outer = F.col("outside")
    chunk_index = F.col("chunk") + F.when(is_outer, 0).otherwise(num_outer)
    other_chunks = F.sequence(
        F.lit(0), num_outer - 1 + F.when(is_outer, F.col("inner")).otherwise(0)
    )
    paired = chunked.join(chunk_counts.filter(num_outer > 0), "block").withColumn(
        "other", F.explode(other_chunks)
    )
    tile_id = F.greatest(chunk_index, "other") * num_outer + F.least(
        chunk_index, "other"
    )
    return paired.select("set_id", "label", "block", tile_id.alias("tile"))


def _links(tiles: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between labels whose sets are connected within a tile."""

    def find_tile_edges(members: pa.Table) -> pa.Table:
        sets = [
            shingle_hashes(text, minhash.shingle_words)
            for text in get_utf8_texts(members)
        ]
        labels = members["label"].to_numpy()
        merged = Tile(sets, minhash).merged_labels(labels)
        return pa.table([labels, merged], schema=_EDGE_SCHEMA).filter(labels != merged)

    by_tile = tiles.join(texts, "set_id").groupBy("block", "tile")
    return by_tile.applyInArrow(find_tile_edges, "label long, merged long")


def _relabel_members(members: DataFrame, components: MeasuredCheckpoint) -> DataFrame:
    joined = members.join(
        components.for_join(), F.col("label") == F.col("node"), "left"
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "node", "component"
    )


def _assign_component_ids(
    signatures: DataFrame, sets: DataFrame, components: MeasuredCheckpoint
) -> DataFrame:
    """Propagate each component's minimum document ID to its sets and then to all rows."""
    labelled = sets.join(components.for_join(), "set_id", "left").select(
        "digest", "doc_id", F.coalesce("label", "set_id").alias("label")
    )
    min_doc_ids = aggregate_for_skew_join(
        labelled, ["label"], F.min("doc_id").alias("component_id")
    )
    set_components = labelled.join(min_doc_ids, "label").select(
        "digest", "component_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return signatures.join(set_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )
