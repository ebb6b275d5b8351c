"""Pipelines for periodic employee extracts: lake loads, incremental tables, history and models."""

from millrace.plans.staff.analysis import (
    employee_roster_changes,
    median_imputation,
    missing_value_cleanup,
    pay_rate_regression,
    user_function_model,
)
from millrace.plans.staff.feed import employee_change_feed, employee_feed_repair
from millrace.plans.staff.incremental import (
    incremental_append,
    incremental_delete_insert,
    incremental_insert_overwrite,
    incremental_upsert,
)
from millrace.plans.staff.lake import (
    department_dimension_load,
    department_history_load,
    employee_lakehouse_load,
    employee_mart_refresh,
    lakehouse_load,
    pay_history_load,
)
from millrace.plans.staff.models import staff_model_runs
from millrace.plans.staff.privacy import protect_id_numbers
from millrace.plans.staff.snapshots import (
    snapshot_by_check,
    snapshot_by_source_time,
    snapshot_by_timestamp,
    snapshot_hard_deletes,
)

__all__ = [
    "department_dimension_load",
    "department_history_load",
    "employee_change_feed",
    "employee_feed_repair",
    "employee_lakehouse_load",
    "employee_mart_refresh",
    "employee_roster_changes",
    "incremental_append",
    "incremental_delete_insert",
    "incremental_insert_overwrite",
    "incremental_upsert",
    "lakehouse_load",
    "median_imputation",
    "missing_value_cleanup",
    "pay_history_load",
    "pay_rate_regression",
    "protect_id_numbers",
    "snapshot_by_check",
    "snapshot_by_source_time",
    "snapshot_by_timestamp",
    "snapshot_hard_deletes",
    "staff_model_runs",
    "user_function_model",
]
