"""Parquet directories bucketed by key, so that joins on that key avoid shuffling them.

Spark only recognizes bucketing through the catalog. The bucket spec is therefore stored in a
metadata file, and an external table is registered temporarily for each read or write.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.execution import configured
from millrace.functions.columns import named, quote_name, sql_string
from millrace.sources.folders import Folder
from millrace.sources.parquet import read_parquet

BUCKET_BYTES = 128 * 2**20

_FEWEST, _MOST = 2**3, 2**16
_METADATA_FILE = "_buckets.json"


class BucketSpec(NamedTuple):
    """A layout of ``count`` buckets, assigned by Spark's hash of ``keys``."""

    keys: list[str]
    count: int

    @classmethod
    def for_size(cls, keys: Sequence[str], size: int) -> Self:
        """Return a spec for ``size`` bytes. The count is a power of two, so it rarely changes."""
        required_buckets = min(max(size / BUCKET_BYTES, _FEWEST), _MOST)
        return cls(list(keys), 2 ** math.ceil(math.log2(required_buckets)))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if the layout matches."""
        return rows.repartition(self.count, *map(named, self.keys))

    def write(self, rows: DataFrame, path: str) -> None:
        """Write a new directory. Call ``arrange`` first: a task writes a file per bucket it has."""
        spark = rows.sparkSession
        # Force bucketed scans even without a join, so a rewritten bucket stays in one task and file.
        bucketed_scan_conf = {
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
        }
        with _temporary_table_name(spark) as table_name, configured(
            spark, bucketed_scan_conf
        ):
            rows.write.bucketBy(self.count, self.keys).saveAsTable(
                table_name, "parquet", path=path
            )
        Folder(spark, path).write_text(_METADATA_FILE, json.dumps(self._asdict()))

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a Parquet directory, as a bucketed table if it has at least ``count / 2`` buckets.

        Fewer buckets would also limit the parallelism of the other side of a join.
        """
        folder = Folder(spark, path)
        stored_spec = (
            BucketSpec(**json.loads(folder.read_text(_METADATA_FILE)))
            if folder.holds(_METADATA_FILE)
            else None
        )
        if stored_spec is None or stored_spec.count * 2 < self.count:
            return read_parquet(spark, path, schema=schema)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(map(quote_name, stored_spec.keys))}) "
                f"INTO {stored_spec.count} BUCKETS LOCATION {sql_string(folder.uri)}"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its data files."""
    table_name = f"millrace_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
