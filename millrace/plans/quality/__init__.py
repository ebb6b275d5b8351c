"""Data quality checks across tables: data tests, freshness, load audits and reconciliation."""

from millrace.plans.quality.checks import (
    data_test_suite,
    extract_comparison,
    history_range_check,
    load_audit,
    source_freshness,
    table_comparison,
)
from millrace.plans.quality.gated import gated_model_build

__all__ = [
    "data_test_suite",
    "extract_comparison",
    "gated_model_build",
    "history_range_check",
    "load_audit",
    "source_freshness",
    "table_comparison",
]
