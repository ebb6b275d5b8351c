"""Read and write plain Parquet directories that are compatible with other tools."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``: the file or directory ``NAME.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all paths in one scan. ``schema`` selects columns by case-insensitive name."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), schema=schema)


def cluster_for_write(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort rows for a partitioned write, co-locating equal ``cluster_by`` values.

    Rebalancing coalesces each partition into a few files and splits skewed ones across tasks.
    """
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *cluster_by
    )


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the table at ``path``, partitioned by the ``partition_by`` columns."""
    writer = rows.write.partitionBy(*partition_by).options(
        partitionOverwriteMode="static"
    )
    writer.parquet(path, mode="overwrite")


def list_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the partition values under ``path``, as they appear in the directory names."""
    prefix = f"{column}="
    names = Folder(spark, path).names()
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable[object],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions present in ``rows``, and truncate any others listed in ``values``.

    All other partitions are unchanged. Spark commits the new files only after all are written, so
    a failed write keeps the old data. Partition values must be numbers, dates or simple strings
    that need no path escaping.
    """
    table_dir = Folder(rows.sparkSession, path)
    files_before = {
        f"{column}={value}": table_dir.names(f"{column}={value}") for value in values
    }
    writer = rows.write.partitionBy(column).options(partitionOverwriteMode="dynamic")
    writer.save(path, file_format, "overwrite", **options)
    for partition, files in files_before.items():
        # Every write generates new file names, so unchanged names mean the partition got no rows.
        if table_dir.names(partition) == files:
            rows.drop(column).limit(0).write.save(
                f"{path}/{partition}", file_format, "overwrite"
            )
