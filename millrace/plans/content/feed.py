"""Filter a streaming text feed by language and keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.strings import contains_any
from millrace.streaming.running import AVAILABLE_NOW, Pace, run_streams
from millrace.streaming.sinks import FileSink
from millrace.streaming.topics import stream_table
from millrace.workspace import Workspace


def keyword_feed_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    terms: Sequence[str] = ("license", "token"),
    language: str = "en",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream documents that match ``language`` and contain any of the ``terms`` to a file sink."""
    workspace = Workspace(spark, output_dir)
    matching_df = (
        stream_table(spark, data_dir, "documents", pace)
        .filter((F.col("lang") == language) & contains_any("text", terms))
        .select("doc_id", "source", "text")
    )
    sink = FileSink(workspace.path("matching_documents"))
    run_streams(workspace, {"matching_documents": sink.writer(matching_df)}, pace)
    return sink.read(spark, matching_df.schema)
