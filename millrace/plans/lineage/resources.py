"""Build the lineage graph's resources and links from the node table.

A resource is an enabled node outside the audit tool's own package. A link is an edge between a
resource and one of its direct parents, where both exist and neither is a test.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import is_true
from millrace.functions.strings import extract_directory, file_name
from millrace.operators.graph import find_all_paths
from millrace.operators.joins import flag_matches
from millrace.operators.unions import union_superset
from millrace.plans.lineage.conventions import (
    OTHER_LAYER,
    DEFAULT_CONVENTIONS,
    Conventions,
)
from millrace.sources.parquet import read_table

_OWN_PACKAGE = "audit_kit"
_TYPES_WITHOUT_LAYER = ["test", "source", "metric", "exposure", "seed"]
_TYPES_WITHOUT_PARENTS = ["source", "seed"]
_UNPERSISTED_MATERIALIZATIONS = ["view", "ephemeral"]


def of_type(*types: str) -> Column:
    """Return a predicate matching resources of any of the given types."""
    return F.col("resource_type").isin(*types)


def read_resources(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per resource, with its name, file location, layer and distinct ``parents``.

    ``layer`` is derived from the name prefix, falling back to ``folder_layer``, the deepest layer
    folder in the path. ``is_view`` flags resources that persist no data. ``tested_id`` is a test's
    target, taken from its last dependency.
    """
    nodes = read_table(spark, data_dir, "lineage_nodes")
    in_scope = F.coalesce("is_enabled", F.lit(True)) & (
        F.col("package_name") != _OWN_PACKAGE
    )
    name = F.col("node_name")
    has_layer = ~of_type(*_TYPES_WITHOUT_LAYER)
    source_table = F.concat("source_name", F.lit("."), name)
    prefix = F.concat(F.substring_index(name, "_", 1), F.lit("_"))
    parents = F.array_except("depends_on", F.array(F.lit(None).cast("string")))
    resources = nodes.filter(in_scope).select(
        F.col("unique_id").alias("resource_id"),
        F.when(of_type("source"), source_table).otherwise(name).alias("resource_name"),
        "resource_type",
        F.when(~of_type("source"), prefix).alias("prefix"),
        extract_directory("file_path").alias("directory_path"),
        file_name("file_path").alias("file_name"),
        "materialization",
        is_true(F.col("materialization").isin(_UNPERSISTED_MATERIALIZATIONS)).alias(
            "is_view"
        ),
        "is_described",
        "source_name",
        "tested_column",
        F.when(of_type("test"), F.try_element_at("depends_on", F.lit(-1))).alias(
            "tested_id"
        ),
        F.when(~of_type(*_TYPES_WITHOUT_PARENTS), parents).alias("parents"),
    )
    folder_layer = conventions.layer_by_folder(F.col("directory_path"))
    layer = F.coalesce(
        conventions.layer_by_prefix(F.col("prefix")), "folder_layer", F.lit(OTHER_LAYER)
    )
    with_folder_layer = resources.withColumn(
        "folder_layer", F.when(has_layer, folder_layer)
    )
    return with_folder_layer.withColumn("layer", F.when(has_layer, layer))


def edges_of(resources: DataFrame) -> DataFrame:
    """Pair each resource with every declared parent, known or not, or with null if it has none."""
    parent_refs = resources.withColumn("parent_id", F.explode_outer("parents"))
    edges = flag_matches(
        parent_refs, resources, {"parent_id": "resource_id"}, "parent_known"
    )
    is_primary = is_true(F.col("parent_id") == F.col("tested_id")).alias(
        "is_primary_test"
    )
    return edges.select("resource_id", "parent_id", "parent_known", is_primary)


def links_of(resources: DataFrame) -> DataFrame:
    """Return one row per link, with ``parent_`` and ``child_`` id, name, type and layer columns."""
    non_tests = resources.filter(~of_type("test"))
    children = non_tests.select(
        *_endpoint_columns("child"), F.explode("parents").alias("parent_id")
    )
    parents = non_tests.select(
        *_endpoint_columns("parent"), F.col("is_view").alias("parent_is_view")
    )
    # Force a sort-merge join: both sides grow with the graph, but their ids compress so well that
    # Spark underestimates their size and would broadcast one.
    return children.join(parents.hint("merge"), "parent_id")


def with_has_children(df: DataFrame, id_col: str, resources: DataFrame) -> DataFrame:
    """Add ``has_children`` for the resource in ``id_col``, without building the links table."""
    parent_refs = resources.filter(~of_type("test")).select(
        F.explode("parents").alias("named")
    )
    return flag_matches(df, parent_refs, {id_col: "named"}, "has_children")


def build_lineage_paths(resources: DataFrame, links: DataFrame) -> DataFrame:
    """Return all paths over the links, plus a zero-length path for each non-test resource.

    ``chain_of_views`` is true if every resource before the last one is a view or ephemeral.
    """
    flagged_links = links.withColumnRenamed("parent_is_view", "chain_of_views")
    self_paths = resources.filter(~of_type("test")).select(
        F.array("resource_id").alias("path"),
        F.col("resource_id").alias("parent_id"),
        F.col("resource_id").alias("child_id"),
        F.lit(0).alias("distance"),
    )
    return union_superset(
        [find_all_paths(flagged_links, ["chain_of_views"]), self_paths]
    )


def _endpoint_columns(role: str) -> list[Column]:
    columns = {"id": "resource_id", "name": "resource_name", "type": "resource_type"}
    aliased_cols = [
        F.col(column).alias(f"{role}_{suffix}") for suffix, column in columns.items()
    ]
    return [*aliased_cols, F.col("layer").alias(f"{role}_layer")]
