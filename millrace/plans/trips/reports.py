"""Publish reports to a caller-specified store."""

from pyspark.sql import DataFrame

from millrace.execution import checkpoint
from millrace.sources.stores import Store
from millrace.workspace import Workspace


def publish_report(
    report: DataFrame, name: str, output_dir: str | None, store: Store | None
) -> DataFrame:
    """Publish to ``store`` if given, otherwise to the Parquet directory ``name`` in the workspace.

    Returns the published rows without rescanning the source trips.
    """
    if store is None:
        return Workspace(report.sparkSession, output_dir).store(name, report)
    report = checkpoint(report)
    store.publish(report)
    return report
