"""JSON readers and writers that preserve microsecond timestamp precision."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.execution import create_small_dataframe
from millrace.operators.documents import decode_elements
from millrace.sources.folders import Folder

# Spark's writers truncate to milliseconds by default. Its readers need no options for these formats.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default a stream ignores files over a week older than its newest, which can skip copied files.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files."""
    df.write.options(**TIMESTAMP_FORMAT_OPTIONS).json(path, mode="overwrite")


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multiline: bool = False,
    undecodable: str | None = None,
    nested: bool = False,
) -> DataFrame:
    """Read one record per line, or with ``multiline`` one object or array of objects per file.

    Malformed records fail the read, unless ``undecodable`` names a corrupt record column for them.
    ``nested`` enables recursive file lookup, which disables partition discovery.
    """
    reader = spark.read.options(multiLine=multiline, recursiveFileLookup=nested)
    if undecodable is None:
        return reader.json(path, schema, mode="FAILFAST")
    permissive_schema = StructType([*schema, StructField(undecodable, StringType())])
    return reader.json(
        path,
        permissive_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=undecodable,
    )


def read_json_arrays(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    *,
    quoted_integers: bool = False,
    max_file_bytes: int = 2**30,
) -> DataFrame:
    """Recursively read UTF-8 files that each contain one JSON array, returning a row per element.

    Each row has the source file's ``path`` and the columns of ``decode_elements``. An invalid
    element does not affect the others, and an unparseable file yields one row with its ``reason``.
    Each file is parsed whole by a single task, so files larger than ``max_file_bytes`` are not
    opened and get the reason ``too_large``. A missing directory, an empty file or an empty array
    yields no rows.
    """
    if not Folder(spark, input_dir).holds("."):
        return decode_elements(
            create_small_dataframe(spark, [], "path string, text string"),
            "text",
            schema,
        )
    text_df = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    files_df = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    return _elements(text_df, files_df, schema, quoted_integers, max_file_bytes)


def stream_json_arrays(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    rate_limit_options: Mapping[str, int],
    *,
    quoted_integers: bool = False,
    max_file_bytes: int = 2**30,
) -> DataFrame:
    """Stream the same rows as ``read_json_arrays``, reading each file once regardless of its age.

    ``rate_limit_options`` is the ``file_limit`` of the stream's pacing settings. Files are tracked
    by path, so they must appear atomically and are not reprocessed if modified. Names starting
    with ``_`` or ``.`` are ignored and can be used for in-progress writes.
    """
    Folder(spark, input_dir).create()
    options = {
        **rate_limit_options,
        **_MAX_FILE_AGE_OPTIONS,
        "recursiveFileLookup": True,
    }
    text_df = spark.readStream.options(**options).text(input_dir, wholetext=True)
    files_df = spark.readStream.load(
        input_dir, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    return _elements(text_df, files_df, schema, quoted_integers, max_file_bytes)


def _elements(
    text_df: DataFrame,
    files_df: DataFrame,
    schema: str,
    quoted_integers: bool,
    max_file_bytes: int,
) -> DataFrame:
    """Parse files within the size limit, and report the rest using only ``files_df`` metadata."""
    path = F.col("_metadata.file_path")
    within_limit = F.col("_metadata.file_size") <= max_file_bytes
    text = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}"))
    json_df = text_df.filter(within_limit).select(
        path.alias("path"), text.alias("text")
    )
    elements_df = decode_elements(json_df, "text", schema, quoted_integers)
    oversized_df = files_df.filter(~within_limit).select(
        path.alias("path"), F.lit("too_large").alias("reason")
    )
    return elements_df.unionByName(oversized_df, allowMissingColumns=True)
