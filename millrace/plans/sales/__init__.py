"""Order and customer pipelines: the sales fact table, its marts and the customer tables."""

from millrace.plans.sales.customers import (
    customer_activity_split,
    customer_order_pages,
    customer_orders_json,
    customer_rfm,
)
from millrace.plans.sales.facts import order_wide_table, sales_fact_build, sales_mart
from millrace.plans.sales.orders import (
    catalog_columns,
    date_dimension,
    model_build,
    order_date_dimension,
    order_surrogate_keys,
    repeat_transaction_series,
)
from millrace.plans.sales.rebuilds import downstream_model_rebuild, stale_model_rebuild
from millrace.plans.sales.reports import sales_warehouse_run

__all__ = [
    "catalog_columns",
    "customer_activity_split",
    "customer_order_pages",
    "customer_orders_json",
    "customer_rfm",
    "date_dimension",
    "downstream_model_rebuild",
    "model_build",
    "order_date_dimension",
    "order_surrogate_keys",
    "order_wide_table",
    "repeat_transaction_series",
    "sales_fact_build",
    "sales_mart",
    "sales_warehouse_run",
    "stale_model_rebuild",
]
