"""Register tables and views in the catalog and inspect their metadata."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from millrace.execution import create_small_dataframe
from millrace.functions.columns import quote_name, sql_string
from millrace.sources.folders import Folder
from millrace.sources.versioned import VersionedTable


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create the catalog schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} LOCATION {sql_string(location)}"
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register the Parquet files at ``location`` as an external table, without copying them.

    An existing external table with the same name is replaced. A managed table raises an error,
    because dropping it would delete its data files.
    """
    table = _quote_identifier(name)
    if spark.catalog.tableExists(table):
        _require_external(spark, table)
        spark.sql(f"DROP TABLE {table}")
    metadata = {
        column: {"comment": comment} for column, comment in (comments or {}).items()
    }
    table_schema = StructType(
        [StructField(f.name, f.dataType, True, metadata.get(f.name)) for f in schema]
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {table} ({table_schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {sql_string(Folder(spark, location).uri)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def serve_table(storage: VersionedTable, name: str) -> DataFrame:
    """Point the catalog table ``name`` at the latest full overwrite of ``storage``.

    If the schema is unchanged, this is a single catalog update with no downtime for readers.
    """
    spark = storage.spark
    table = _quote_identifier(name)
    df = storage.read()
    (location,) = storage.parts.values()
    if spark.catalog.tableExists(table) and spark.table(table).dtypes == df.dtypes:
        _require_external(spark, table)
        spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string(location)}")
        return spark.table(table)
    return register_external_table(spark, name, location, df.schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session-scoped temporary view ``name``, without writing data."""
    df.createOrReplaceTempView(quote_name(name))
    return df.sparkSession.table(quote_name(name))


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a persistent view for ``query``, visible to other sessions."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS {query}")
    return spark.table(_quote_identifier(name))


def describe_schema(spark: SparkSession, schema_name: str) -> DataFrame:
    """Return one row per column of every table and view in a catalog schema."""
    relations = [
        table
        for table in spark.catalog.listTables(schema_name)
        if not table.isTemporary
    ]
    rows = [
        (
            relation.name.lower(),
            column.name.lower(),
            "view" if relation.tableType == "VIEW" else "table",
            position,
            column.dataType.simpleString(),
            column.metadata.get("comment"),
        )
        for relation in relations
        for position, column in enumerate(
            spark.table(_quote_identifier(f"{schema_name}.{relation.name}")).schema,
            start=1,
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "table_name string, column_name string, relation_kind string, column_no int, "
        "data_type string, column_comment string",
    )


def _require_external(spark: SparkSession, table: str) -> None:
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")


def _quote_identifier(name: str) -> str:
    return ".".join(map(quote_name, name.split(".")))
