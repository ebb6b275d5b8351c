"""Publish to an external data store through any Spark connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Store:
    """A sink defined by a connector format, its options and a save mode.

    Options often contain credentials, so they are excluded from ``repr`` to keep them out of logs.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    mode: str = "overwrite"

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` using the configured save mode."""
        df.write.format(self.format).options(**self.options).mode(self.mode).save()

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the store's contents. Schemaless formats, such as JSON, need a ``schema``."""
        return (
            spark.read.format(self.format).options(**self.options).load(schema=schema)
        )
