"""Modelling rules for lineage audits. Each check returns the findings for one or more rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.execution import checkpoint_with_metrics
from millrace.functions.columns import is_true
from millrace.functions.strings import matches_wildcards
from millrace.operators.graph import compute_longest_distances
from millrace.operators.joins import flag_matches
from millrace.operators.nesting import collect_sorted
from millrace.operators.shaping import explode_matching_conditions
from millrace.operators.unions import union_tagged
from millrace.plans.lineage.conventions import DEFAULT_CONVENTIONS, Conventions
from millrace.plans.lineage.resources import of_type, with_has_children


def find_layering_violations(links: DataFrame) -> DataFrame:
    """Find links that skip a layer or violate the layer order."""
    parent_type = F.col("parent_type")
    child_type = F.col("child_type")
    parent_layer = F.col("parent_layer")
    child_layer = F.col("child_layer")
    from_source = parent_type == "source"
    from_model = parent_type == "model"
    # Window partitions stay small: each is bounded by a single child's dependency list.
    window = Window.partitionBy("child_id")
    has_mixed_parents = F.bool_or(from_source).over(window) & F.bool_or(
        from_model
    ).over(window)
    downstream_layers = ["marts", "intermediate"]
    staging_types = ["model", "snapshot"]
    into_staging = (child_layer == "staging") & child_type.isin(staging_types)
    conditions = {
        "direct_join_to_source": F.col("mixed_parents") & (child_type == "model"),
        "marts_on_source": from_source & child_layer.isin(downstream_layers),
        "staging_on_marts": (
            from_model
            & parent_layer.isin(downstream_layers)
            & into_staging
            & (child_type == "model")
        ),
        "staging_on_staging": (
            (parent_layer == "staging") & parent_type.isin(staging_types) & into_staging
        ),
        "exposure_on_view": from_model
        & F.col("parent_is_view")
        & (child_type == "exposure"),
    }
    flagged_links = links.withColumn("mixed_parents", has_mixed_parents)
    return explode_matching_conditions(flagged_links, conditions, "rule_name").select(
        "rule_name", "parent_id", "child_id"
    )


def find_fanout_violations(
    resources: DataFrame,
    links: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Find resources with too many leaf models, child models or sources, listing those by name."""
    from_source = F.col("parent_type") == "source"
    into_model = F.col("child_type") == "model"
    conditions = {
        "model_fanout": into_model & ~F.col("has_children"),
        "source_fanout": from_source & into_model,
        "multiple_sources_joined": from_source,
    }
    rule = F.col("rule_name")
    is_fan_in = rule == "multiple_sources_joined"
    resource_id = F.when(is_fan_in, F.col("child_id")).otherwise(F.col("parent_id"))
    related_name = F.when(is_fan_in, F.col("parent_name")).otherwise(
        F.col("child_name")
    )
    flagged_links = with_has_children(links, "child_id", resources)
    matched_links = explode_matching_conditions(
        flagged_links, conditions, "rule_name"
    ).withColumn("resource_id", resource_id)
    grouped_df = collect_sorted(
        matched_links, ["rule_name", "resource_id"], related_name, "names"
    )
    threshold = F.when(rule == "model_fanout", conventions.fanout_leaves).otherwise(2)
    return grouped_df.filter(F.size("names") >= threshold).select(
        "rule_name",
        "resource_id",
        F.size("names").cast("bigint").alias("related_count"),
        F.array_join("names", ", ").alias("related_names"),
    )


def find_resource_violations(
    resources: DataFrame,
    links: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Find root models, unused sources, undocumented models and naming violations."""
    candidates = resources.filter(of_type("model", "source"))
    candidates = flag_matches(
        candidates, links, {"resource_id": "child_id"}, "has_parents"
    )
    candidates = with_has_children(candidates, "resource_id", resources)
    has_invalid_prefix, allowed_prefixes = naming_rule(conventions)
    conditions = {
        "root_model": of_type("model") & ~F.col("has_parents"),
        "unused_source": of_type("source") & ~F.col("has_children"),
        "undocumented_model": of_type("model") & ~F.col("is_described"),
        "naming_violation": has_invalid_prefix,
    }
    suggested_prefixes = F.when(
        F.col("rule_name") == "naming_violation", allowed_prefixes
    )
    return explode_matching_conditions(candidates, conditions, "rule_name").select(
        "rule_name",
        "resource_id",
        "layer",
        suggested_prefixes.alias("allowed_prefixes"),
    )


def naming_rule(conventions: Conventions) -> tuple[Column, Column]:
    """Return a predicate for invalid model prefixes, and the layer's allowed prefixes, if any."""
    prefixes = conventions.prefixes_of(F.col("layer"))
    has_invalid_prefix = of_type("model") & ~F.array_contains(prefixes, F.col("prefix"))
    return has_invalid_prefix, F.when(
        F.size(prefixes) > 0, F.array_join(prefixes, ", ")
    )


def folder_rule(conventions: Conventions) -> tuple[Column, Column]:
    """Return a predicate for resources in another layer's folder, and a suggested path.

    The path is null if the resource's layer has no folder.
    """
    folder = conventions.folder_of(F.col("layer"))
    suggested_path = F.concat(F.lit("models/.../"), folder, F.lit("/.../"), "file_name")
    return F.col("layer") != F.col("folder_layer"), suggested_path


def staging_models(resources: DataFrame) -> DataFrame:
    """Return the models in the staging layer."""
    return resources.filter(of_type("model") & (F.col("layer") == "staging"))


def find_misplaced_files(
    resources: DataFrame,
    ancestors: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Find resources in the wrong directory and return a ``suggested_path`` for each.

    At a minimum, ``ancestors`` must pair every staging model (``child_id``) with each of its
    upstream resources (``parent_id``).
    """
    directory = F.col("directory_path")
    sources = resources.filter(of_type("source"))
    upstream_sources = (
        ancestors.join(
            sources.selectExpr("resource_id AS parent_id", "source_name"), "parent_id"
        )
        .selectExpr("child_id AS resource_id", "source_name")
        .distinct()
    )
    staging_df = (
        staging_models(resources)
        .drop("source_name")
        .join(upstream_sources, "resource_id")
    )
    model_dirs = resources.filter(of_type("model")).select(
        F.col("resource_id").alias("tested_id"), directory.alias("model_folder")
    )
    tests = resources.filter(of_type("test")).join(model_dirs, "tested_id")

    outside_source_dir = ~directory.contains(F.col("source_name"))
    staging_path = F.concat(
        F.lit("models/staging/"), "source_name", F.lit("/"), "file_name"
    )

    def select_violations(
        df: DataFrame, condition: Column, suggested_path: Column
    ) -> DataFrame:
        return df.filter(condition).select(
            "resource_id", suggested_path.alias("suggested_path")
        )

    findings_by_rule = {
        "staging_directory": select_violations(
            staging_df, outside_source_dir, staging_path
        ),
        "layer_directory": select_violations(resources, *folder_rule(conventions)),
        "source_directory": select_violations(
            sources, outside_source_dir, staging_path
        ),
        "test_directory": select_violations(
            tests, directory != F.col("model_folder"), F.col("model_folder")
        ),
    }
    return union_tagged(findings_by_rule, "rule_name")


def find_upstream_rejoins(links: DataFrame) -> DataFrame:
    """Find triangles where a resource's only child also depends on one of that resource's parents.

    Starting from single-child resources limits the candidates to one per link.
    """
    edges = links.select("parent_id", "child_id")
    single_child_nodes = (
        edges.groupBy(F.col("parent_id").alias("middle_id"))
        .agg(F.count("*").alias("children"), F.min("child_id").alias("child_id"))
        .filter(F.col("children") == 1)
    )
    vertex_cols = ["parent_id", "middle_id", "child_id"]
    return (
        edges.withColumnRenamed("child_id", "middle_id")
        .join(single_child_nodes, "middle_id")
        .filter(F.size(F.array_distinct(F.array(vertex_cols))) == len(vertex_cols))
        .join(edges, ["parent_id", "child_id"], "left_semi")
        .select(vertex_cols)
    )


def chained_views(
    resources: DataFrame,
    view_paths: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the view-only paths that end at a model, with a ``too_long`` flag."""
    models = resources.filter(of_type("model")).selectExpr("resource_id AS child_id")
    too_long = (F.col("distance") >= conventions.chain_links).alias("too_long")
    model_paths = view_paths.join(models, "child_id", "left_semi")
    return model_paths.select("path", "parent_id", "child_id", "distance", too_long)


def find_longest_view_chains(resources: DataFrame, links: DataFrame) -> DataFrame:
    """Return each model that ends a view chain, with the ``distance`` of its longest chain."""
    distances = compute_longest_distances(links.filter("parent_is_view")).toDF(
        "resource_id", "distance"
    )
    return distances.filter("distance > 0").join(
        resources.filter(of_type("model")), "resource_id", "semi"
    )


def mark_exceptions(findings: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Add an ``excepted`` flag using a table of ``rule_name``, ``column_name`` and ``pattern``.

    A finding is excepted if, for any exception to its rule, the named string column matches the
    pattern or is null. An exception that names a missing or non-string column fails the job.
    """
    entries = F.collect_set(F.struct("column_name", "pattern")).alias("exceptions")
    rule_exceptions = checkpoint_with_metrics(
        exceptions.groupBy("rule_name").agg(entries)
    ).for_join()
    string_cols = [name for name, data_type in findings.dtypes if data_type == "string"]

    def matches_exception(exception: Column) -> Column:
        column_name = exception.column_name
        value = F.coalesce(
            *(F.when(column_name == name, F.col(name)) for name in string_cols)
        )
        is_match = value.isNull() | matches_wildcards(value, exception.pattern)
        error = F.raise_error(
            F.format_string("findings have no text column %s", column_name)
        )
        return F.when(column_name.isin(string_cols), is_match).otherwise(error)

    is_excepted = is_true(F.exists("exceptions", matches_exception)).alias("excepted")
    return findings.join(rule_exceptions, "rule_name", "left").select(
        *findings.columns, is_excepted
    )
