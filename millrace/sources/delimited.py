"""CSV readers and writers that round-trip data losslessly.

By default Spark trims whitespace, escapes with backslashes, truncates timestamps to milliseconds
and reads empty strings as null. This module uses RFC 4180, with an empty field for null and ``""``
for an empty string.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.folders import Folder

_DIALECT = {
    "quote": '"',
    "escape": '"',
    # Without this option, the parser drops NUL characters in quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    **_DIALECT,
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Spark reads an unquoted empty field as its null marker, and a quoted one as an empty string. The
# marker must be non-empty to distinguish the two.
_NULL_SENTINEL = "\x00\uffffnull\uffff\x00"
_CSV_NAME = re.compile(r"\.csv(\.(gz|bz2|zst|lz4|snappy|deflate))?\Z", re.IGNORECASE)
# Limit the file size, because a multiline CSV file is not splittable and is read by a single task.
_ROWS_PER_FILE = 250_000
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Overwrite ``path`` with CSV files, each with a header row.

    Set ``compressed`` to gzip the files. ``read_csv`` reads them transparently, one task per file.
    """
    options = WRITE_OPTIONS | _FAST_GZIP if compressed else WRITE_OPTIONS
    df.write.partitionBy(*partition_by).options(
        **options,
        sep=sep,
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    ).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    sep: str = ",",
    header: bool = True,
    splittable: bool = False,
    empty_is_null: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files using ``schema`` if given, otherwise with string or inferred column types.

    Files without a CSV extension are rejected immediately. Headers or values that do not match the
    schema fail when the rows are read. Set ``splittable`` if no field contains a line break, so
    that large files can be split across tasks.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.options(
        **_DIALECT,
        sep=sep,
        header=header,
        multiLine=not splittable,
        nullValue="" if empty_is_null else _NULL_SENTINEL,
        inferSchema=infer_types,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(path)
    non_csv_files = sorted(
        name for name in df.inputFiles() if not _CSV_NAME.search(name)
    )
    if non_csv_files:
        raise ValueError(
            f"{len(non_csv_files)} input files are not CSV, such as {non_csv_files[0]}"
        )
    return df


def read_exports(
    spark: SparkSession,
    export_dir: str,
    schemas: Mapping[str, StructType | str] | None = None,
    splittable: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read each ``NAME.csv`` in a directory as a table, inferring types if it has no schema.

    ``splittable`` lists the tables whose fields contain no line breaks; see ``read_csv``.
    """
    schemas = schemas or {}
    paths_by_table = {
        _CSV_NAME.sub("", name): f"{export_dir}/{name}"
        for name in Folder(spark, export_dir).names()
        if _CSV_NAME.search(name)
    }
    return {
        table: read_csv(
            spark,
            path,
            schemas.get(table),
            splittable=table in splittable,
            infer_types=table not in schemas,
        )
        for table, path in paths_by_table.items()
    }
