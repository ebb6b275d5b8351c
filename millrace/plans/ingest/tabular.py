"""Ingest CSV files and spreadsheets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.profiling import profile_columns
from millrace.sources.delimited import read_csv
from millrace.sources.seeds import get_type_category, read_seed
from millrace.sources.sheets import promote_header
from millrace.workspace import Workspace


def csv_to_parquet_landing(
    spark: SparkSession,
    input_path: str,
    table: str,
    schema: str,
    output_dir: str | None = None,
    delimiter: str = ",",
    splittable: bool = False,
) -> DataFrame:
    """Convert CSV files to the typed Parquet table ``raw/TABLE``, overwriting it.

    ``schema`` is a DDL string such as ``"id bigint, name string"``. Non-CSV files are rejected
    before anything is written.
    """
    df = read_csv(spark, input_path, schema, sep=delimiter, splittable=splittable)
    return Workspace(spark, output_dir).store(f"raw/{table}", df)


def seed_load(
    spark: SparkSession,
    input_path: str,
    table: str,
    output_dir: str | None = None,
    column_types: Mapping[str, str] | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Load CSV files into a table with an inferred schema and return its column profile.

    ``column_types`` overrides the inferred types, for example to preserve leading zeros. Set
    ``splittable`` if no field contains a line break, so a large file can be read in parallel.
    """
    seed_df = read_seed(spark, input_path, column_types, splittable)
    stored_df = Workspace(spark, output_dir).reload(table, seed_df)
    type_categories = F.lit([get_type_category(field) for field in stored_df.schema])
    type_category = F.element_at(type_categories, F.col("column_no")).alias("kind")
    return profile_columns(stored_df).select(
        "column_name",
        "column_no",
        type_category,
        "null_count",
        "distinct_values",
        "max_length",
    )


def sheet_ingest(
    sheet_df: DataFrame, table: str, output_dir: str | None = None
) -> DataFrame:
    """Reload a table of strings from ``row_no`` and ``cells``, using the first row as the header."""
    return Workspace(sheet_df.sparkSession, output_dir).reload(
        table, promote_header(sheet_df)
    )
