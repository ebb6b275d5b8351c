"""Test and documentation coverage for models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from millrace.execution import create_small_dataframe
from millrace.functions.numbers import rounded_ratio
from millrace.plans.lineage.conventions import DEFAULT_CONVENTIONS, Conventions
from millrace.plans.lineage.resources import of_type, read_resources


def lineage_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test count and whether any of its columns has primary key tests."""
    return models_with_tests(read_resources(spark, data_dir)).drop("is_described")


def lineage_coverage(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute documentation and test coverage for models, overall and per layer."""
    return coverage(
        models_with_tests(read_resources(spark, data_dir, conventions)), conventions
    )


def models_with_tests(resources: DataFrame) -> DataFrame:
    """Return each model with its ``test_count`` and ``key_tested`` flag.

    A column counts as a tested key if it has exactly two ``unique`` or ``not_null`` tests in total.
    """
    name = F.col("resource_name")
    is_key_test = name.startswith("unique") | name.startswith("not_null")
    test_stats = (
        resources.filter(of_type("test"))
        .groupBy(
            F.col("tested_id").alias("resource_id"),
            F.coalesce("tested_column", F.lit("")),
        )
        .agg(
            F.count("*").alias("tests"), (F.count_if(is_key_test) == 2).alias("is_key")
        )
        .groupBy("resource_id")
        .agg(
            F.sum("tests").alias("test_count"), F.bool_or("is_key").alias("key_tested")
        )
    )
    models = resources.filter(of_type("model")).select(
        "resource_id", "layer", "is_described"
    )
    joined_df = models.join(test_stats, "resource_id", "left")
    return joined_df.fillna({"test_count": 0, "key_tested": False})


def coverage(
    models: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Aggregate ``models_with_tests`` into an ``all`` row and one row per layer, even if empty."""
    counts = (
        models.withColumn("scope", F.explode(F.array(F.lit("all"), "layer")))
        .groupBy("scope")
        .agg(
            F.count("*").alias("models"),
            F.count_if("is_described").alias("documented_models"),
            F.count_if(F.col("test_count") > 0).alias("tested_models"),
            F.sum("test_count").alias("total_tests"),
        )
    )
    scope_rows = [(scope,) for scope in ("all", *conventions.layers)]
    scopes = create_small_dataframe(models.sparkSession, scope_rows, "scope string")
    pct_type = DecimalType(5, 2)
    ratio_type = DecimalType(18, 4)
    metrics = {
        "documented_pct": rounded_ratio(
            F.col("documented_models") * 100, "models", pct_type
        ),
        "tested_pct": rounded_ratio(F.col("tested_models") * 100, "models", pct_type),
        "tests_per_model": rounded_ratio("total_tests", "models", ratio_type),
    }
    return scopes.join(counts, "scope", "left").fillna(0).withColumns(metrics)
