"""Lineage audit jobs: one per rule group, plus a full project audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import checkpoint, run_concurrently, create_small_dataframe
from millrace.operators.graph import find_all_paths, compute_shortest_distances
from millrace.operators.unions import union_superset, union_tagged
from millrace.plans.lineage import rules
from millrace.plans.lineage.conventions import DEFAULT_CONVENTIONS, Conventions
from millrace.plans.lineage.coverage import coverage, models_with_tests
from millrace.plans.lineage.resources import (
    edges_of,
    links_of,
    build_lineage_paths,
    read_resources,
    with_has_children,
)
from millrace.sources.delimited import read_csv
from millrace.sources.parquet import (
    cluster_for_write,
    replace_partitions,
    write_parquet,
)
from millrace.workspace import Workspace

RULE_NAMES = (
    "direct_join_to_source",
    "marts_on_source",
    "staging_on_marts",
    "staging_on_staging",
    "exposure_on_view",
    "model_fanout",
    "source_fanout",
    "multiple_sources_joined",
    "root_model",
    "unused_source",
    "undocumented_model",
    "naming_violation",
    "staging_directory",
    "layer_directory",
    "source_directory",
    "test_directory",
    "rejoined_upstream",
    "chained_views",
    "missing_key_tests",
)
EXCEPTION_SCHEMA = "rule_name string, column_name string, pattern string"
ACCEPTED_EXCEPTIONS = (
    ("direct_join_to_source", "parent_id", "model.%.stg_%"),
    ("model_fanout", "resource_id", "model.commons.%"),
    ("undocumented_model", "resource_id", "%.rpt_%"),
)
TEAM_CONVENTIONS = Conventions(
    prefixes={
        "staging": ["stg_", "snap_"],
        "transform": ["int_"],
        "marts": ["fct_", "dim_", "tbl_"],
        "reporting": ["rpt_"],
    },
    folders={
        "staging": "staging",
        "transform": "intermediate",
        "marts": "marts",
        "reporting": "reports",
    },
    fanout_leaves=4,
    chain_links=3,
)


def lineage_edge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct dependencies that violate the layering rules."""
    return rules.find_layering_violations(links_of(read_resources(spark, data_dir)))


def lineage_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources with too many direct dependants or sources, listing the related names."""
    resources = read_resources(spark, data_dir)
    return rules.find_fanout_violations(resources, links_of(resources))


def lineage_node_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find root models, unused sources, undocumented models and naming violations."""
    resources = read_resources(spark, data_dir)
    return rules.find_resource_violations(resources, links_of(resources))


def lineage_rejoins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources whose only child also depends directly on one of their parents."""
    return rules.find_upstream_rejoins(
        _checkpoint_edges(read_resources(spark, data_dir))
    )


def lineage_chained_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find view chains that end at a model, traversing only links whose parent is a view."""
    resources = read_resources(spark, data_dir)
    return rules.chained_views(
        resources, find_all_paths(links_of(resources).filter("parent_is_view"))
    )


def lineage_directory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models, sources and tests in the wrong directory and suggest the correct path.

    A staging model's sources are found by traversing upstream, without enumerating paths.
    """
    resources = read_resources(spark, data_dir)
    reversed_edges = _checkpoint_edges(resources).toDF("child_id", "parent_id")
    start_nodes = rules.staging_models(resources).selectExpr(
        "resource_id AS node", "resource_id"
    )
    ancestors = compute_shortest_distances(reversed_edges, start_nodes).selectExpr(
        "node AS parent_id", "resource_id AS child_id"
    )
    return rules.find_misplaced_files(resources, ancestors)


def lineage_convention_audit(
    spark: SparkSession, data_dir: str, conventions: Conventions = TEAM_CONVENTIONS
) -> DataFrame:
    """Validate names, directories, fan-out and view chains against custom conventions.

    Unset ``Conventions`` fields use the same defaults as the other audits. Each finding has either
    ``advice`` (allowed prefixes or a suggested path) or a ``measure`` (the leaf model count or the
    length of the longest view chain).
    """
    resources = checkpoint(read_resources(spark, data_dir, conventions))
    links = checkpoint(links_of(resources))

    def select_violations(condition: Column, advice: Column) -> DataFrame:
        return resources.filter(condition).select(
            "resource_id", "layer", advice.alias("advice")
        )

    model_links = with_has_children(
        links.filter("child_type = 'model'"), "child_id", resources
    )
    fanouts = model_links.filter("NOT has_children").groupBy("parent_id").count()
    chains = rules.find_longest_view_chains(resources, links)
    resource_findings = {
        "naming_violation": select_violations(*rules.naming_rule(conventions)),
        "layer_directory": select_violations(*rules.folder_rule(conventions)),
    }
    graph_findings = {
        "model_fanout": fanouts.filter(F.col("count") >= conventions.fanout_leaves),
        "chained_views": chains.filter(F.col("distance") >= conventions.chain_links),
    }
    measures = {
        name: df.toDF("resource_id", "measure") for name, df in graph_findings.items()
    }
    layers = resources.select("resource_id", "layer")
    measures_df = union_tagged(measures, "rule_name").join(layers, "resource_id")
    return union_superset([union_tagged(resource_findings, "rule_name"), measures_df])


def lineage_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exceptions: str | DataFrame | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Audit the project and return a status per rule: ``warn`` if any finding is not excepted.

    ``exceptions`` is a DataFrame or CSV file of accepted findings, with the columns ``rule_name``,
    ``column_name`` and ``pattern``. Writes the graph tables, the coverage metrics and a
    ``findings`` table of non-excepted findings, partitioned by rule, to the output directory.
    """
    workspace = Workspace(spark, output_dir)
    if exceptions is None:
        exceptions = create_small_dataframe(
            spark, ACCEPTED_EXCEPTIONS, EXCEPTION_SCHEMA
        )
    elif isinstance(exceptions, str):
        exceptions = read_csv(spark, exceptions, EXCEPTION_SCHEMA)
    resources = workspace.store(
        "resources", read_resources(spark, data_dir, conventions)
    )
    table_builders = {
        "edges": edges_of,
        "links": links_of,
        "model_tests": models_with_tests,
    }
    _, links, models = run_concurrently(
        spark,
        lambda name: workspace.store(name, table_builders[name](resources)),
        table_builders,
    )
    paths = workspace.store("paths", build_lineage_paths(resources, links))
    write_parquet(coverage(models, conventions), workspace.path("coverage"))

    findings = _evaluate_all_rules(resources, links, paths, models, conventions)
    findings = workspace.store(
        "all_findings", rules.mark_exceptions(findings, exceptions)
    )
    open_findings = cluster_for_write(
        findings.filter(~F.col("excepted")).drop("excepted"), ["rule_name"]
    )
    replace_partitions(
        open_findings, workspace.path("findings"), "rule_name", RULE_NAMES
    )

    counts = findings.groupBy("rule_name").agg(
        F.count("*").alias("findings"), F.count_if("excepted").alias("excepted")
    )
    all_rules = create_small_dataframe(
        spark, [(name,) for name in RULE_NAMES], "rule_name string"
    )
    status = F.when(F.col("findings") > F.col("excepted"), "warn").otherwise("pass")
    return (
        all_rules.join(counts, "rule_name", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _checkpoint_edges(resources: DataFrame) -> DataFrame:
    return checkpoint(links_of(resources).select("parent_id", "child_id"))


def _evaluate_all_rules(
    resources: DataFrame,
    links: DataFrame,
    paths: DataFrame,
    models: DataFrame,
    conventions: Conventions,
) -> DataFrame:
    findings_by_rule = {
        "rejoined_upstream": rules.find_upstream_rejoins(links),
        "chained_views": (
            rules.chained_views(resources, paths.filter("chain_of_views"), conventions)
            .filter("too_long")
            .drop("too_long")
        ),
        "missing_key_tests": (
            models.filter(~F.col("key_tested")).select(
                "resource_id", "layer", "test_count"
            )
        ),
    }
    return union_superset(
        [
            rules.find_layering_violations(links),
            rules.find_fanout_violations(resources, links, conventions),
            rules.find_resource_violations(resources, links, conventions),
            rules.find_misplaced_files(resources, paths, conventions),
            *(
                df.withColumn("rule_name", F.lit(name))
                for name, df in findings_by_rule.items()
            ),
        ]
    )
