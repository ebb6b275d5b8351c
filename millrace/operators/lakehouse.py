"""Daily load of a source table through the staging, curated and mart layers of a lakehouse."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.dates import month_key, months_before
from millrace.functions.predicates import complete, within_lookback
from millrace.operators.incremental import (
    IncrementalTable,
    is_after_watermark,
    iter_pending_batches,
)
from millrace.operators.latest import latest_per_key
from millrace.operators.merges import delete_insert, evolve_schema
from millrace.operators.shaping import conform_to_schema, lowercase_column_names
from millrace.sources.buckets import BucketSpec
from millrace.sources.catalog import register_external_table
from millrace.sources.parquet import read_parquet, replace_partitions, list_partitions
from millrace.sources.versioned import VersionedTable
from millrace.streaming.changelog import ChangelogTable

logger = logging.getLogger(__name__)

# Approximate bytes per Parquet value, for sizing the initial buckets. Compaction uses actual sizes.
_VALUE_BYTES = 8


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for turning staged extracts into curated rows. Column names are lowercase.

    ``renames`` are applied first, then ``columns`` are selected (all by default). Deduplication
    keeps the row with the latest ``modified`` per key, then the greatest ``tie_breakers``.
    """

    keys: Sequence[str]
    modified: str
    tie_breakers: Sequence[str] = ()
    columns: Sequence[str] = ("*",)
    renames: Mapping[str, str] = field(default_factory=dict)
    extract_date: str = "extract_date"
    lookback_days: int = 2


class LoadReport(NamedTuple):
    """Row and key counts for the extract processed by one load."""

    run_date: date
    staged_rows: int
    distinct_keys: int
    set_aside: int


class Lakehouse:
    """A table's ``curated``, ``mart`` and ``set_aside`` (quarantine) data under ``base_path``.

    The initial load is bucketed by key. Later loads append only changed rows, as in a
    ``ChangelogTable``, so read the table through ``current``. The mart is stored as Parquet,
    partitioned by month of ``curated_date``. A refresh rewrites the run's month and the preceding
    ``mart_months``, reading only the loads from that period. Older months are left unchanged.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, spec: LoadSpec, mart_months: int = 2
    ):
        self._spark = spark
        self._spec = spec
        self._mart_months = mart_months
        self.curated = VersionedTable(spark, f"{base_path}/curated")
        self.set_aside = VersionedTable(spark, f"{base_path}/set_aside")
        self.mart_path = f"{base_path}/mart"

    def current(self) -> DataFrame:
        """Return the most recently loaded curated row for each key."""
        return self._changelog(self.curated.schema).latest()

    def written_since(self, start_date: date) -> DataFrame:
        """Return the curated rows last written on or after ``start_date``.

        Partitions are named after their last load and later ones take precedence, so earlier
        partitions are pruned.
        """
        dated_partitions = [
            name
            for name in self.curated.parts
            if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
        ]
        earlier_partitions = [
            name for name in dated_partitions if name < start_date.isoformat()
        ]
        latest_df = self._changelog(self.curated.schema).latest(
            without=earlier_partitions
        )
        return latest_df.filter(F.col("curated_date") >= start_date)

    def load(self, staging_path: str, run_date: date) -> LoadReport:
        """Merge the extract for ``run_date`` into the curated table and refresh the mart.

        The initial load includes every key. Later loads upsert only rows modified within the
        lookback window. Rows with an incomplete key are quarantined in ``set_aside``. Each step is
        idempotent, so an interrupted load is safe to retry.
        """
        extract_df = self._staged(staging_path).filter(
            F.col(self._spec.extract_date) == run_date
        )
        return self._load(extract_df, run_date, self._reports(extract_df))

    def catch_up(self, staging_path: str) -> list[LoadReport]:
        """Load all staged extracts after the last curated one, oldest first."""
        if last_run := self.curated.label:
            # The last load may have been interrupted between the merge and the mart refresh.
            self.refresh_mart(date.fromisoformat(last_run))
        staged_df = self._staged(staging_path)
        date_column = self._spec.extract_date
        reports = self._reports(
            staged_df.filter(is_after_watermark(date_column, last_run))
        )
        pending_batches = iter_pending_batches(staged_df, date_column, last_run)
        return [
            self._load(extract_df, run_date, reports)
            for run_date, extract_df in pending_batches
        ]

    def refresh_mart(self, run_date: date) -> None:
        """Rewrite recent monthly partitions from the curated table, clearing those with no rows."""
        start_date = months_before(run_date, self._mart_months)
        recent_df = _with_month_key(self.written_since(start_date))
        existing_months = list_partitions(self._spark, self.mart_path, "month_key")
        months_to_replace = [
            month for month in existing_months if month >= f"{start_date:%Y%m}"
        ]
        replace_partitions(recent_df, self.mart_path, "month_key", months_to_replace)

    def serve_mart(self, table_name: str) -> DataFrame:
        """Register the mart as the external table ``table_name`` and return that table."""
        schema = _with_month_key(self.curated.read([])).schema
        return register_external_table(
            self._spark, table_name, self.mart_path, schema, ["month_key"]
        )

    def _staged(self, staging_path: str) -> DataFrame:
        return lowercase_column_names(read_parquet(self._spark, staging_path))

    def _changelog(self, schema: StructType) -> ChangelogTable:
        keys = self._spec.keys
        return ChangelogTable(
            self.curated, schema, keys, ["curated_date"], in_order=True
        )

    def _reports(self, staged_df: DataFrame) -> dict[date, LoadReport]:
        """Build a report for each staged extract in a single scan of the key columns."""
        spec = self._spec
        dated_df = staged_df.withColumn("_run_date", F.to_date(spec.extract_date))
        by_run_date = dated_df.withColumnsRenamed(dict(spec.renames)).groupBy(
            "_run_date"
        )
        null_key_count = F.count_if(~complete(spec.keys))
        counts_df = by_run_date.agg(
            F.count("*"), F.count_distinct(*spec.keys), null_key_count
        )
        return {row["_run_date"]: LoadReport(*row) for row in counts_df.collect()}

    def _load(
        self, extract_df: DataFrame, run_date: date, reports: Mapping[date, LoadReport]
    ) -> LoadReport:
        spec = self._spec
        extract_df = extract_df.withColumnsRenamed(dict(spec.renames)).select(
            *spec.columns
        )
        has_complete_key = complete(spec.keys)
        report = reports.get(run_date, LoadReport(run_date, 0, 0, 0))
        logger.info("extract of %s: %d rows, %d distinct keys, %d set aside", *report)
        if report.set_aside:
            self.set_aside.append(
                extract_df.filter(~has_complete_key), run_date.isoformat()
            )

        def curate(df: DataFrame) -> DataFrame:
            latest_df = latest_per_key(
                df, spec.keys, [spec.modified, *spec.tie_breakers]
            )
            return latest_df.withColumn("curated_date", F.lit(run_date))

        # Filtering before deduplication is safe: if any row of a key is recent, so is its latest.
        is_recent = within_lookback(spec.modified, run_date, spec.lookback_days)
        changes_df = curate(extract_df.filter(has_complete_key & is_recent))
        if not IncrementalTable(self.curated).loaded:
            initial_df = curate(extract_df.filter(has_complete_key))
            estimated_bytes = (
                report.distinct_keys * len(initial_df.columns) * _VALUE_BYTES
            )
            bucket_spec = BucketSpec.for_size(spec.keys, estimated_bytes)
            self.curated.replace(
                bucket_spec.arrange(initial_df), run_date.isoformat(), bucket_spec
            )
        elif run_date > date.fromisoformat(self.curated.label):
            schema = evolve_schema(
                self.curated.schema, changes_df.schema, "append_new_columns"
            )
            self._changelog(schema).merge(
                conform_to_schema(changes_df, schema), run_date.isoformat()
            )
        else:
            # Reloaded rows cannot take precedence by date, so merge them by rewriting the table.
            schema = self.curated.schema
            merged_df = delete_insert(
                self.current(), conform_to_schema(changes_df, schema), spec.keys
            )
            bucket_spec = self._changelog(schema).buckets(self.curated.parts.values())
            self.curated.replace(
                bucket_spec.arrange(merged_df), self.curated.label, bucket_spec
            )
        self.refresh_mart(run_date)
        return report


def _with_month_key(curated_df: DataFrame) -> DataFrame:
    return curated_df.withColumn("month_key", month_key("curated_date"))
