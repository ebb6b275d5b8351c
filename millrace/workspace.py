"""Storage locations for a job's tables, exports and streaming checkpoints."""

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millrace.execution import create_scratch_dir
from millrace.functions.columns import named
from millrace.sources.catalog import create_schema
from millrace.sources.folders import Folder
from millrace.sources.parquet import read_parquet, write_parquet
from millrace.sources.versioned import VersionedTable


class Workspace:
    """A job's output directory and the catalog schema for its named tables.

    Rerunning a job with the same ``root`` resumes from the state stored there. Without a ``root``,
    the job gets a new scratch directory under the cluster's shared directory, which lasts until the
    application ends.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, schema: str | None = None
    ):
        self.spark = spark
        self._schema = schema
        self.root = (
            create_scratch_dir(spark) if root is None else Folder(spark, root).uri
        )

    def path(self, *segments: str) -> str:
        """Return the path of a directory inside the workspace."""
        return "/".join([self.root, *segments])

    def position(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return self.path("positions", stream_name)

    def table(self, name: str) -> VersionedTable:
        """Return a versioned table that is updated in place across runs."""
        return VersionedTable(self.spark, self.path(name))

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the plain Parquet directory ``name`` and read it back."""
        write_parquet(df, self.path(name), partition_by)
        stored_df = read_parquet(self.spark, self.path(name), schema=df.schema)
        return stored_df.select(*map(named, df.columns))

    def reload(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically create or overwrite the table ``name`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    @cached_property
    def schema(self) -> str:
        """The catalog schema, created on first use. Defaults to one schema per workspace root."""
        name = (
            self._schema
            or f"millrace_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        create_schema(self.spark, name, self.path("catalog"))
        return name
