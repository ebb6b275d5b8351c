"""Sales exports: aggregates with high price outliers removed, and copies to external stores."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint
from millrace.functions.numbers import percent
from millrace.operators.outliers import iqr_bounds
from millrace.operators.shaping import explode_groupings
from millrace.plans.vehicles.pricing import read_priced_sales
from millrace.sources.delimited import write_csv
from millrace.sources.parquet import read_table
from millrace.sources.stores import Store
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)

BREAKDOWNS = ["motorcycle_name", "motorcycle_group"]


def vehicle_trimmed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by model and by group after removing high price deviation outliers."""
    trimmed_sales, retained_pct = _trimmed_breakdowns(spark, data_dir)
    return trimmed_sales.groupBy("breakdown", "group_value").agg(
        F.sum("qty").alias("qty_sum"),
        F.avg("qty").alias("qty_mean"),
        F.sum("total").alias("total_sum"),
        F.avg("total").alias("total_mean"),
        F.avg("deviation").alias("deviation_mean"),
        F.lit(retained_pct).cast("double").alias("kept_pct"),
    )


def vehicle_sales_clean_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove high price deviation outliers and export daily totals by model and by group as CSV."""
    workspace = Workspace(spark, output_dir)
    trimmed_sales, retained_pct = _trimmed_breakdowns(spark, data_dir)
    logger.info("trimming kept %s percent of the sales", retained_pct)
    totals = checkpoint(
        trimmed_sales.filter(F.isnotnull("purchase_date"))
        .groupBy("breakdown", "purchase_date", "group_value")
        .agg(F.sum("total").alias("total_sum"))
    )
    for breakdown in BREAKDOWNS:
        export = totals.filter(F.col("breakdown") == breakdown).drop("breakdown")
        path = workspace.path(f"daily_totals_by_{breakdown}")
        write_csv(export.withColumnRenamed("group_value", breakdown), path)
    return totals


def outside_store_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: Store | None = None,
    columns: Sequence[str] = ("sale_id", "purchase_date", "dealer_origin", "total"),
) -> DataFrame:
    """Publish the selected sales columns to an external store and return the store's contents.

    If no ``store`` is given, overwrite a JSON directory in the workspace.
    """
    store = store or Store(
        "json", {"path": Workspace(spark, output_dir).path("published_sales")}
    )
    sales = read_table(spark, data_dir, "vehicle_sales").select(*columns)
    store.publish(sales)
    return store.read(spark, sales.schema)


def _trimmed_breakdowns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, float | None]:
    """Return sales below the upper IQR deviation bound, per breakdown, and the percent retained."""
    sales = read_priced_sales(spark, data_dir)
    (bounds,) = iqr_bounds(sales, ["deviation"])
    (retained_pct,) = sales.agg(
        percent(F.count_if(bounds.kept()), F.count("*"))
    ).first()
    groupings = {name: F.col(name) for name in BREAKDOWNS}
    trimmed_sales = explode_groupings(
        sales.filter(bounds.kept()), groupings, "breakdown", "group_value"
    )
    return trimmed_sales.filter(F.isnotnull("group_value")), retained_pct
