"""Jobs that run the corpus operators on a data directory's tables with production settings.

Most jobs return one row per document or page. When an operator's output is large, such as token
ids, the job returns counts and digests that can be used to compare runs.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint
from millrace.functions.columns import is_true
from millrace.llm.batches import limit_arrow_batch_bytes
from millrace.llm.corpus import read_corpus, select_texts, words
from millrace.llm.decontamination import Benchmark, flag_contaminated
from millrace.llm.filter_audit import audit_filters, evaluate_text_filters
from millrace.llm.lexical_search import search
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.minhash import MinHash
from millrace.llm.near_dedup import find_near_duplicate_groups
from millrace.llm.packing import pack_sequences, explode_pieces
from millrace.llm.personal_data import find_pii
from millrace.llm.pieces import Encoding, round_trip_pieces
from millrace.llm.quality_classifier import quality_score, train_quality_model
from millrace.llm.quality_rules import check_quality
from millrace.llm.rule_ensemble import RuleEnsemble
from millrace.llm.sharding import pack_shards
from millrace.llm.token_records import read_token_records, write_token_records
from millrace.llm.url_filter import UrlRule, extract_alias_links, filter_urls
from millrace.sources.parquet import read_table
from millrace.workspace import Workspace

MIN_QUALITY_SCORE = 0.3
END_OF_DOCUMENT = 2
PACKING_SEPARATOR = 0

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), MinHash(threshold)
    ).drop("text_hash")


def build_balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping duplicates together.

    A document's size is its byte length plus 16 for framing, and its word count approximates its
    token count. ``law`` names the balance guarantee. Shards are repacked from scratch when the
    shard count changes, so ``grown_shard`` is always null.
    """
    doc_stats = select_texts(read_corpus(spark, data_dir), "doc_id", "text").select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 16).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.size(words(F.col("text"))).alias("n_words"),
        F.xxhash64("text").alias("text_hash"),
    )
    return pack_shards(
        doc_stats, shards, group="text_hash", size="size", tokens="n_words"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_words",
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Flag documents that contain items from the ``benchmark`` table, and list those items."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"), threshold)
    flagged = flag_contaminated(read_corpus(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "item_ids", "containment")


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL or an alias of it."""
    pages = read_corpus(spark, data_dir, "pages")
    return filter_urls(
        pages.select("page_id", "url"), URL_RULES, extract_alias_links(pages)
    ).drop("url")


def run_sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    return compute_piece_digests(read_corpus(spark, data_dir), model)


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as comma-separated ``kind:start:end`` entries.

    The four context-independent kinds also get counts and a digest of their spans.
    """
    base_kinds = ("email", "ip", "card", "phone")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the prose quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_rules = F.array(F.lit("n_words"), F.lit("repeat_word_ratio"))
    return check_quality(read_corpus(spark, data_dir), report=stat_names).select(
        "doc_id",
        *(f"quality.statistics.{name}" for name in stat_names),
        F.arrays_overlap("quality.broken_rules", base_rules).alias("base_failed"),
        "quality.kept",
        F.array_join("quality.broken_rules", ",").alias("broken_rules"),
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all token ids to a new ``tokens`` directory, then read them back and summarize them."""
    tokens_dir = Workspace(spark, output_dir).path("tokens")
    tokenizer = tokenizer or _get_tokenizer_path("byte_bpe_50k.json")
    write_token_records(
        read_table(spark, data_dir, "documents"), tokens_dir, tokenizer, END_OF_DOCUMENT
    )
    return read_token_records(spark, tokens_dir, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(ids) DIV 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def line_dedup(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    return remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text"), threshold
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it meets the keep threshold.

    A fifth of the ids are ``held_out`` from training. Rows with a null id are never held out.
    """
    docs = read_corpus(spark, data_dir)
    score = quality_score(
        F.col("text"), build_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what five filters remove per language at each step of all 120 orderings.

    A document fails A if it has under 100 words, B if under 80% of its words are distinct, C if
    over 10% of its characters are uppercase A-Z, D if it contains any of ``#$%&*|``, and E if it
    duplicates an earlier document. ``good_lost`` and ``toxic_lost`` count removed documents with at
    least one good or toxic label, respectively.
    """
    predicates = {
        "A": lambda text: F.size(words(text)) < 100,
        "B": lambda text: _is_below_percent(
            F.size(F.array_distinct(words(text))), 80, F.size(words(text))
        ),
        "C": lambda text: _is_below_percent(
            F.length(_strip_uppercase(text)), 90, F.length(text)
        ),
        "D": lambda text: text.rlike("[#$%&*|]"),
    }
    is_good = F.expr("bool_or(quality = 1) AS good")
    is_toxic = F.expr("bool_or(toxic = 1) AS toxic")
    labels = (
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_good, is_toxic)
    )
    return audit_filters(
        evaluate_text_filters(
            read_corpus(spark, data_dir), predicates, part="lang"
        ).join(labels, "doc_id", "left"),
        {name: F.col("fails")[name] for name in predicates}
        | {"E": F.col("later_copy")},
        part="part",
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def benchmark_search(spark: SparkSession, data_dir: str, top_k: int = 20) -> DataFrame:
    """Return the top matching documents and their scores for each item in ``benchmark``."""
    return search(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark"), top_k
    )


def build_packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    sequence_length: int = 1024,
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids.

    The last sequence is padded unless its length is a power of two. If ``output_dir`` is set, the
    sequences are written there as the ``sequences`` table.
    """
    sequences = pack_sequences(
        read_corpus(spark, data_dir),
        tokenizer or _get_tokenizer_path("byte_bpe_50k.json"),
        PACKING_SEPARATOR,
        sequence_length,
        unpadded=[2**power for power in range(sequence_length.bit_length())],
    )
    if output_dir is not None:
        sequences = Workspace(spark, output_dir).store("sequences", sequences)
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def build_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Train the quality classifier on the labels that are not held out."""
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def compute_piece_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode and decode each text. ``aligned_bytes`` counts the bytes covered by token spans."""
    schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, aligned_bytes long"
    )
    model = model or _get_tokenizer_path("piece_bpe_32k.model")
    with limit_arrow_batch_bytes(docs.sparkSession):
        return checkpoint(round_trip_pieces(docs, model, _summarize_round_trip, schema))


def _summarize_round_trip(
    encoding: Encoding, decoded: str
) -> tuple[int, str, str, int]:
    ids_csv = ",".join(map(str, encoding.ids.tolist()))
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in (ids_csv, decoded))
    return len(encoding.ids), *digests, int((encoding.ends - encoding.begins).sum())


def _is_below_percent(count: Column, percent: int, total: Column) -> Column:
    return 100 * count.cast("bigint") < percent * total.cast("bigint")


def _strip_uppercase(text: Column) -> Column:
    return F.regexp_replace(text, "[A-Z]+", "")


def _is_held_out() -> Column:
    return is_true(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)


def _get_tokenizer_path(filename: str) -> str:
    """Return the path of ``filename`` in the directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
