"""Aggregating groups of rows into arrays and JSON documents.

When the result is a single value per group, the final stage must hold that value in one task.
For groups above the 2 GB limit per value, ``json_pages`` and ``nest`` return multiple rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import broadcast_if_small, checkpoint_with_metrics
from millrace.functions.numbers import floor_divide
from millrace.operators.joins import join_null_safe
from millrace.operators.ordering import add_sequence_key


def collect_sorted(
    df: DataFrame, keys: Sequence[str], element: Column, output_col: str
) -> DataFrame:
    """Collect ``element`` into one ascending array per key, keeping duplicates and nulls.

    Duplicates are shuffled as one (element, count) pair and expanded only in the final array, so
    the data a task collects and sorts is bounded by the distinct count rather than the row count.
    """
    counts_df = df.groupBy(*keys, element.alias("element")).agg(
        F.count("*").alias("copies")
    )
    sorted_counts = F.sort_array(F.collect_list(F.struct("element", "copies")))
    expanded = F.transform(
        sorted_counts, lambda x: F.array_repeat(x.element, x.copies.cast("int"))
    )
    return counts_df.groupBy(*keys).agg(F.flatten(expanded).alias(output_col))


def json_pages(
    children_df: DataFrame,
    parent_key: str,
    child_key: str,
    record: Column,
    per_page: int = 100_000,
) -> DataFrame:
    """Paginate each parent's children into JSON arrays of up to ``per_page`` records, in key order."""
    paged_df = _collect_in_chunks(
        children_df.select(parent_key, child_key, record.alias("record")),
        [parent_key],
        per_page,
    )
    return paged_df.groupBy(parent_key, F.col("part_no").alias("page")).agg(
        _collect_json_array(child_key).alias("json")
    )


def children_as_json(
    children_df: DataFrame,
    parent_key: str,
    child_key: str,
    record: Column,
    output_col: str,
) -> DataFrame:
    """Return one JSON array of child ``record`` structs per parent, ordered by ``child_key``."""
    records_df = children_df.select(
        parent_key, child_key, record.alias("record")
    ).repartition(parent_key)
    return records_df.groupBy(parent_key).agg(
        _collect_json_array(child_key).alias(output_col)
    )


def nest(
    df: DataFrame, levels: Mapping[str, Sequence[str]], max_rows: int = 10_000
) -> DataFrame:
    """Nest rows into arrays of structs, one level per entry of ``levels``, outermost first.

    Each entry maps an array name to that level's grouping columns; the innermost array holds all
    remaining columns. A top-level group above ``max_rows`` is split across multiple rows,
    identified by ``part_no``, so no data is dropped and each row fits in a task.
    """
    outer_keys = next(iter(levels.values()))
    nested_df = _collect_in_chunks(df, outer_keys, max_rows)
    keys = [column for columns in levels.values() for column in columns]
    for array_col, level_keys in reversed(list(levels.items())):
        struct_cols = [
            column for column in nested_df.columns if column not in (*keys, "part_no")
        ]
        elements = F.sort_array(F.collect_list(F.struct(*struct_cols)))
        nested_df = nested_df.groupBy(*keys, "part_no").agg(elements.alias(array_col))
        keys = [column for column in keys if column not in level_keys]
    return nested_df


def unnest(df: DataFrame, *array_cols: str) -> DataFrame:
    """Reverse ``nest`` by exploding the given arrays of structs into rows, outermost first."""
    for array_col in array_cols:
        df = df.select("*", F.inline(array_col)).drop(array_col)
    return df.drop("part_no")


def _collect_in_chunks(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Split each group into chunks (``part_no``) and repartition by key and chunk.

    Chunks follow the sort order of the non-key columns. Only groups above ``max_rows`` need row
    numbers, which come from a sort that distributes each group across many tasks.
    """
    large_groups = checkpoint_with_metrics(
        df.groupBy(*keys).count().filter(F.col("count") > max_rows)
    )
    chunked_df = df.withColumn("part_no", F.lit(0))
    if large_groups.count:
        large_keys_df = large_groups.for_join().select(*keys)
        order_by = list(dict.fromkeys([*keys, *df.columns]))
        numbered_df = add_sequence_key(
            join_null_safe(df, large_keys_df, keys, "semi"), order_by, "_number"
        )
        offsets_df = numbered_df.groupBy(*keys).agg(F.min("_number").alias("_first"))
        joined_df = join_null_safe(
            numbered_df, broadcast_if_small(offsets_df, large_groups.size), keys
        )
        part_no = floor_divide(F.expr("_number - _first"), max_rows).cast("int")
        small_groups_df = join_null_safe(chunked_df, large_keys_df, keys, "anti")
        chunked_df = small_groups_df.union(joined_df.select(*df.columns, part_no))
    return chunked_df.repartition(*keys, "part_no")


def _collect_json_array(order_col: str) -> Column:
    """Collect the group's ``record`` values into a JSON array, serialized after the shuffle."""
    return F.to_json(
        F.sort_array(F.collect_list(F.struct(order_col, "record")))["record"]
    )
