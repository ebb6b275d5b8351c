"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Every
stage accepts empty input. Rows with null or duplicate ids are evaluated by their text: duplicate
rows count as one document and are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.corpus import has_word, read_corpus
from millrace.llm.decontamination import Benchmark, drop_contaminated
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.quality_classifier import quality_score
from millrace.sources.parquet import read_table
from millrace.workspace import Workspace

# Line dedup can remove lines from a quoted benchmark item, along with every overlapping shingle.
# The remainder may contain most of the item's words but only a small fraction of its shingles.
CONTAMINATION_THRESHOLD = 0.25


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Text is scored without truncation, and null is treated as empty. If there are no labels, all
    documents are kept.
    """
    model = jobs.build_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(docs["text"], model) >= jobs.MIN_QUALITY_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and update ``n_chars``.

    Documents that lose all their words are dropped as duplicates. Documents that had no words to
    begin with are left unchanged.
    """
    packed_df = docs.select("doc_id", "text", F.struct(docs["*"]).alias("row"))
    is_unchanged = F.size("removed_lines") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    deduped_df = remove_repeated_lines(packed_df).filter(
        is_unchanged | has_word(F.col("text"))
    )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return deduped_df.select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and all documents without words."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark data.

    A document is contaminated if it contains at least ``CONTAMINATION_THRESHOLD`` of a benchmark
    item, or a long passage from one. Documents without words are kept. The items responsible for
    the most dropped documents are logged.
    """
    benchmark = Benchmark(
        read_table(spark, sf_dir, "benchmark"), CONTAMINATION_THRESHOLD
    )
    return drop_contaminated(docs, benchmark)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text.

    Null text is treated as empty and yields no tokens. Long text is encoded without truncation.
    """
    return jobs.compute_piece_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, saving each output by stage name and reading it back."""
    workspace = Workspace(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
    return docs
