"""Copy a data directory and inject synthetic data quality issues for testing."""

from pathlib import Path

import duckdb

# Space-separated non-nullable columns for each table.
NON_NULL_COLUMNS = {
    "payments": "",
    "green_trips": "file_month",
    "yellow_trips": "",
    "hail_trips": "",
    "vehicle_sales": "sale_id",
    "employee_extracts": "row_id businessentityid extract_date modifieddate",
    "api_responses": "response_id endpoint post_id fetched_on",
    "scraped_pages": "scrape_id kind subject fetched_at batch_date",
    "member_changes": "log_pos member_id op changed_at topic",
    "ratings": "rating_id rated_at",
    "business_messages": "msg_offset topic partition_no sent_at",
    "lineage_nodes": "unique_id node_name resource_type file_path package_name",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "part": "p_partkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "nation": "n_nationkey n_name n_regionkey",
    "region": "r_regionkey r_name",
    "events": "event_id",
    "documents": "doc_id",
    "embeddings": "vec_id",
    "pages": "page_id",
}
TABLES_ALLOWING_DUPLICATES = {
    "payments",
    "green_trips",
    "yellow_trips",
    "hail_trips",
    "vehicle_sales",
    "member_changes",
    "ratings",
    "business_messages",
    "lineitem",
    "events",
}
# To simulate skew, about a third of each table's rows get the same value in this column.
SKEWED_COLUMNS = {
    "payments": "namedest",
    "orders": "o_custkey",
    "lineitem": "l_partkey",
    "employee_extracts": "department",
    "member_changes": "member_id",
    "ratings": "member_id",
    "business_messages": "business_id",
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, injecting dirty data by row hash so that identical rows stay identical."""
    with duckdb.connect() as connection:
        for table in NON_NULL_COLUMNS:
            connection.sql(
                f"CREATE OR REPLACE VIEW t AS FROM '{source_dir}/{table}.parquet'"
            )
            columns = connection.sql("DESCRIBE t").fetchall()
            select_list = ", ".join(
                _build_dirty_column_sql(table, name, data_type)
                for name, data_type, *_ in columns
            )
            duplicate_filter = (
                "hash(t) % 20 = 0" if table in TABLES_ALLOWING_DUPLICATES else "false"
            )
            query = f"SELECT {select_list} FROM t UNION ALL SELECT {select_list} FROM t WHERE {duplicate_filter}"
            connection.sql(f"COPY ({query}) TO '{target_dir}/{table}.parquet'")


def _build_dirty_column_sql(table: str, column: str, data_type: str) -> str:
    hash_bucket = f"hash(hash(t)::VARCHAR || '{column}') % 99"
    cases = ["WHEN false THEN NULL"]
    if column not in NON_NULL_COLUMNS[table].split():
        cases.append(f"WHEN {hash_bucket} < 2 THEN NULL")
        if data_type == "VARCHAR":
            cases.append(f"WHEN {hash_bucket} = 2 THEN ''")
        if data_type == "DOUBLE" and table == "payments":
            cases.append(f"WHEN {hash_bucket} = 2 THEN 'nan'::DOUBLE")
    if SKEWED_COLUMNS.get(table) == column:
        cases.append(f"WHEN {hash_bucket} >= 66 THEN (SELECT min({column}) FROM t)")
    return f"CASE {' '.join(cases)} ELSE {column} END AS {column}"
