"""Sales star schema: the wide order table, the fact table and the reporting mart."""

import logging
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import to_money
from millrace.operators.joins import Lookup, denormalize
from millrace.sources.databases import Database
from millrace.sources.delimited import read_exports
from millrace.sources.parquet import read_table
from millrace.workspace import Workspace

logger = logging.getLogger(__name__)

TableLoader = Callable[[str], DataFrame]

EXPORT_SCHEMAS = {
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}
_FACT_COLUMN_RENAMES = {
    "l_orderkey": "order_id",
    "l_linenumber": "line_no",
    "o_custkey": "customer_id",
    "c_nationkey": "customer_nation_id",
    "l_partkey": "part_id",
    "l_suppkey": "supplier_id",
}


def order_wide_table(
    spark: SparkSession,
    exports_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
    splittable: Sequence[str] = (),
) -> DataFrame:
    """Denormalize a directory of CSV exports into one row per order line and publish the result.

    A missing part or supplier produces nulls. A line is dropped if its order, customer or the
    customer's nation is unknown. The result overwrites a Parquet directory and, if ``database`` is
    given, its ``order_lines`` table. List exports without multiline fields in ``splittable`` so
    that multiple tasks can read one large file in parallel.

    Orders and customers add the most row width, so they are joined after the last shuffle of the
    line items. This also co-locates each order's lines, so their repeated values compress well.
    """
    exports = read_exports(spark, exports_dir, EXPORT_SCHEMAS, splittable)
    # Force sort-merge joins: Spark estimates by file size and may broadcast large compressed tables.
    parts, customers = (exports[name].hint("merge") for name in ("part", "customer"))
    customer_nations = exports["nation"].select(
        "n_nationkey", F.col("n_name").alias("customer_nation")
    )
    orders = denormalize(
        exports["orders"], Lookup(customers, {"o_custkey": "c_custkey"}, "inner")
    )
    order_lines = denormalize(
        exports["lineitem"],
        Lookup(parts, {"l_partkey": "p_partkey"}),
        Lookup(exports["supplier"], {"l_suppkey": "s_suppkey"}),
        Lookup(orders, {"l_orderkey": "o_orderkey"}, "inner"),
        Lookup(exports["nation"], {"s_nationkey": "n_nationkey"}),
        Lookup(exports["region"], {"n_regionkey": "r_regionkey"}),
        Lookup(customer_nations, {"c_nationkey": "n_nationkey"}, "inner"),
    ).select(
        "l_orderkey",
        "l_linenumber",
        "l_quantity",
        "l_extendedprice",
        "o_orderdate",
        "o_totalprice",
        F.col("p_name").alias("product_name"),
        "p_type",
        F.col("s_name").alias("supplier_name"),
        F.col("n_name").alias("supplier_nation"),
        F.col("r_name").alias("supplier_region"),
        F.col("c_name").alias("customer_name"),
        "customer_nation",
    )
    stored = Workspace(spark, output_dir).store("order_lines", order_lines)
    if database is not None:
        database.write(stored, "order_lines")
        database.require_rows(spark, "order_lines", stored.count())
    return stored


def sales_fact_build(
    spark: SparkSession, source: str | Database, output_dir: str | None = None
) -> DataFrame:
    """Build the sales fact table: keys, amount and date for each line that matches all dimensions.

    ``source`` is a data directory or a database with the same tables. Source and fact row counts
    are logged to make dropped lines visible.
    """
    load_table = _make_table_loader(spark, source)
    sales = _join_sales_lines(load_table).withColumnsRenamed(_FACT_COLUMN_RENAMES)
    fact = sales.select(
        *_FACT_COLUMN_RENAMES.values(), "supplier_region_id", "amount", "payment_date"
    )
    stored = Workspace(spark, output_dir).store("sales_fact", fact)
    logger.info(
        "%d source lines gave %d fact rows",
        load_table("lineitem").count(),
        stored.count(),
    )
    return stored


def sales_mart(
    spark: SparkSession, source: str | Database, output_dir: str | None = None
) -> DataFrame:
    """Build the reporting mart: fact rows enriched with category, customer name and geography.

    Names come from the joins that build the fact rows, which avoids rejoining the large
    dimensions, and an ``Observation`` counts the fact rows in the same pass. If the mart's row
    count differs, the job fails and the previous mart is preserved.
    """
    load_table = _make_table_loader(spark, source)
    observation = Observation()
    sales = (
        _join_sales_lines(load_table)
        .withColumnsRenamed(_FACT_COLUMN_RENAMES)
        .observe(observation, F.count("*").alias("rows"))
    )
    workspace = Workspace(spark, output_dir)
    return _publish_mart(
        workspace, load_table, sales, lambda: observation.get.get("rows", 0)
    )


def build_mart_from_fact(
    workspace: Workspace, source: str | Database, fact: DataFrame
) -> DataFrame:
    """Build the ``sales_mart`` table from a stored fact table, with the same row count check."""
    load_table = _make_table_loader(workspace.spark, source)
    sales = denormalize(
        fact,
        Lookup(load_table("part"), {"part_id": "p_partkey"}),
        Lookup(load_table("customer"), {"customer_id": "c_custkey"}),
    )
    return _publish_mart(workspace, load_table, sales, fact.count)


def _publish_mart(
    workspace: Workspace,
    load_table: TableLoader,
    sales: DataFrame,
    count_fact_rows: Callable[[], int],
) -> DataFrame:
    def validate_row_count(staged: DataFrame) -> None:
        if (fact_count := count_fact_rows()) != (mart_count := staged.count()):
            raise RuntimeError(
                f"the fact has {fact_count} rows but the mart has {mart_count}"
            )

    mart = denormalize(
        sales,
        Lookup(load_table("nation"), {"customer_nation_id": "n_nationkey"}),
        Lookup(load_table("region"), {"n_regionkey": "r_regionkey"}),
    ).select(
        "payment_date",
        F.col("p_type").alias("category_name"),
        F.col("supplier_id").alias("store_id"),
        F.col("c_name").alias("customer_name"),
        F.col("n_name").alias("country"),
        F.col("r_name").alias("area"),
        "amount",
    )
    table = workspace.table("sales_mart")
    table.replace_if(mart, validate_row_count)
    return table.read()


def _make_table_loader(spark: SparkSession, source: str | Database) -> TableLoader:
    if isinstance(source, Database):
        return cache(lambda name: source.read(spark, name))
    return cache(lambda name: read_table(spark, source, name))


def _join_sales_lines(load_table: TableLoader) -> DataFrame:
    """Return the line items for the fact table, with all order, customer and part columns.

    Customers are joined to orders first to avoid an extra shuffle of the much larger line items.
    """
    orders = denormalize(
        load_table("orders"),
        Lookup(load_table("customer"), {"o_custkey": "c_custkey"}, "inner"),
    )
    regions = load_table("nation").selectExpr(
        "n_nationkey", "n_regionkey AS supplier_region_id"
    )
    return denormalize(
        load_table("lineitem"),
        Lookup(load_table("supplier"), {"l_suppkey": "s_suppkey"}, "inner"),
        Lookup(regions, {"s_nationkey": "n_nationkey"}, "inner"),
        Lookup(load_table("part"), {"l_partkey": "p_partkey"}, "inner"),
        Lookup(orders, {"l_orderkey": "o_orderkey"}, "inner"),
    ).withColumns(
        {"amount": to_money("l_extendedprice"), "payment_date": F.col("o_orderdate")}
    )
