"""Analyse and audit the dependency graphs of SQL model packages."""

from millrace.plans.lineage.audits import (
    lineage_audit_run,
    lineage_chained_views,
    lineage_convention_audit,
    lineage_directory_audit,
    lineage_edge_audit,
    lineage_fanout_audit,
    lineage_node_audit,
    lineage_rejoins,
)
from millrace.plans.lineage.coverage import lineage_coverage, lineage_test_summary
from millrace.plans.lineage.structure import (
    lineage_cycles,
    lineage_edges,
    lineage_levels,
    lineage_paths,
    lineage_resources,
    lineage_selection,
)

__all__ = [
    "lineage_audit_run",
    "lineage_chained_views",
    "lineage_convention_audit",
    "lineage_coverage",
    "lineage_cycles",
    "lineage_directory_audit",
    "lineage_edge_audit",
    "lineage_edges",
    "lineage_fanout_audit",
    "lineage_levels",
    "lineage_node_audit",
    "lineage_paths",
    "lineage_rejoins",
    "lineage_resources",
    "lineage_selection",
    "lineage_test_summary",
]
