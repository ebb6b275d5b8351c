"""Merge strategies that take a target and a source DataFrame and return the new target.

Keys are compared with SQL equality, so a key containing a null never matches. When the source is
small enough for Spark to broadcast automatically, only ``upsert`` shuffles the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.columns import all_of, is_true
from millrace.functions.predicates import complete
from millrace.operators.joins import distinct_keys

SCHEMA_POLICIES = ("ignore", "append_new_columns", "sync_all_columns", "fail")


class SchemaChangeError(ValueError):
    """Raised when the source and target schemas differ under the ``fail`` policy."""

    def __init__(self, added: list[str], removed: list[str], retyped: list[str]):
        super().__init__(
            f"columns added: {added}, removed: {removed}, retyped: {retyped}"
        )
        self.added = added
        self.removed = removed
        self.retyped = retyped


def without_keys_of(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df`` (left anti join).

    With ``(target, source)`` this deletes matched rows from the target. With ``(source, target)``
    it returns the rows to insert.
    """
    return df.join(distinct_keys(other_df, keys), list(keys), "left_anti").select(
        df.columns
    )


def filter_newer_than_target(
    source: DataFrame, target: DataFrame, time_column: str
) -> DataFrame:
    """Return source rows strictly newer than every target row, or all if the target is empty."""
    watermark = target.agg(F.max(time_column)).scalar()
    return source.filter(watermark.isNull() | (F.col(time_column) > watermark))


def delete_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete target rows whose key is in the source, then insert all source rows."""
    return without_keys_of(target, source, keys).unionByName(source)


def insert_overwrite(
    target: DataFrame, source: DataFrame, predicate: Column
) -> DataFrame:
    """Replace target rows matching ``predicate`` with source rows matching it, ignoring keys."""
    return target.filter(~is_true(predicate)).unionByName(source.filter(predicate))


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], is_delete: Column
) -> DataFrame:
    """Remove every changed key from the target, then insert the changes for keys with no delete."""
    inserts_df = without_keys_of(changes, changes.filter(is_delete), keys)
    return without_keys_of(target, changes, keys).unionByName(inserts_df)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    also_matching: str = "true",
) -> DataFrame:
    """Update the ``update`` columns (all by default) of matched rows and insert unmatched rows.

    Source nulls overwrite target values. ``also_matching`` is an additional SQL match condition on
    ``target.`` and ``source.`` columns. Duplicate source keys fail the job because the row to apply
    would be ambiguous.
    """
    keyed_source_df = _require_unique_keys(source.filter(complete(keys)), keys)
    keyed_target_df = target.filter(complete(keys)).select(
        F.struct("*").alias("target")
    )
    join_condition = all_of(
        F.col("target")[key] == F.col(key) for key in keys
    ) & F.expr(also_matching)

    def merge_column(name: str) -> Column:
        should_update = update is None or name in update
        use_source = F.isnotnull("source") if should_update else F.isnull("target")
        source_value = F.col("source")[name]
        target_value = F.col("target")[name]
        return F.when(use_source, source_value).otherwise(target_value).alias(name)

    # Rows with null keys bypass the join, which would shuffle them all to one task.
    null_key_df = target.unionByName(source).filter(~complete(keys))
    joined_df = keyed_target_df.join(keyed_source_df, join_condition, "full")
    return joined_df.select(*map(merge_column, target.columns)).unionByName(null_key_df)


def evolve_schema(target: StructType, source: StructType, policy: str) -> StructType:
    """Return the target schema after a load from ``source`` under ``policy``.

    ``ignore`` keeps it, ``append_new_columns`` adds new source columns, ``sync_all_columns``
    also drops and retypes columns to match the source, and ``fail`` raises on any difference.
    """
    if policy not in SCHEMA_POLICIES:
        raise ValueError(f"{policy!r} is not one of {', '.join(SCHEMA_POLICIES)}")
    target_fields = {field.name.lower(): field for field in target.toNullable()}
    source_fields = {field.name.lower(): field for field in source.toNullable()}
    added = [name for name in source_fields if name not in target_fields]
    removed = [name for name in target_fields if name not in source_fields]
    shared = [name for name in target_fields if name in source_fields]
    retyped = [
        name
        for name in shared
        if target_fields[name].dataType != source_fields[name].dataType
    ]
    if policy == "fail" and (added or removed or retyped):
        raise SchemaChangeError(added, removed, retyped)
    if policy == "sync_all_columns":
        return StructType([source_fields[name] for name in shared + added])
    if policy == "append_new_columns":
        return StructType(
            [*target_fields.values(), *(source_fields[name] for name in added)]
        )
    return StructType(list(target_fields.values()))


def _require_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and the full row as a ``source`` struct, failing on duplicate keys.

    The check reuses the shuffle that the join already requires.
    """
    error_message = F.concat(
        F.lit("the source holds a key more than once: "), F.to_json(F.struct(*keys))
    )
    source_row = F.first(F.struct(*source.columns)).alias("source")
    grouped_df = source.groupBy(*keys).agg(source_row, F.count("*").alias("_copies"))
    return grouped_df.filter(
        F.assert_true(F.col("_copies") == 1, error_message).isNull()
    )
