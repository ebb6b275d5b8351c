"""Join patterns for dimensional models.

No broadcast hints are used because dimensions grow with the data. Spark decides whether to
broadcast based on their measured size, and otherwise shuffles and splits skewed keys across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import all_of
from millrace.functions.dates import truncate
from millrace.operators.unions import union_superset

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class Lookup:
    """A dimension to join. ``on`` maps fact columns to the dimension's key columns."""

    table: DataFrame
    on: Mapping[str, str]
    how: str = "left"


def denormalize(fact_df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join the dimensions in order, omitting their key columns. Null keys never match.

    A lookup may use columns added by an earlier lookup.
    """
    for lookup in lookups:
        key_renames = {
            dimension_key: fact_key for fact_key, dimension_key in lookup.on.items()
        }
        fact_df = fact_df.join(
            lookup.table.withColumnsRenamed(key_renames), list(lookup.on), lookup.how
        )
    return fact_df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key while keeping a downstream join eligible for skew join optimization.

    After a plain ``groupBy`` the join would reuse its shuffle, and Spark never splits partitions
    that an aggregation depends on. Grouping by a struct gives the join a separate shuffle.
    """
    key_struct = F.struct(*keys).alias("_key")
    grouped_df = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return grouped_df.select("_key.*", *grouped_df.columns[1:])


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, suitable for skewed joins (see ``aggregate_for_skew_join``)."""
    return aggregate_for_skew_join(df, keys)


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, str], flag_column: str
) -> DataFrame:
    """Flag whether each row has a match in ``lookup_df``. Multiple matches don't duplicate rows."""
    keys_df = distinct_keys(lookup_df, list(on.values())).withColumn(
        flag_column, F.lit(True)
    )
    return denormalize(df, Lookup(keys_df, on)).fillna({flag_column: False})


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_column: str,
    state_column: str,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Join each event to the greatest state among its key's versions at or before the event time.

    ``state_column`` is a struct in ``versions_df`` whose first field is the sequence number. It is
    null for events that precede all versions. Instead of pairing events with versions, the distinct
    times of both are sorted per key in time buckets of one ``bucket_unit``, which spreads a skewed
    key over many tasks. Each bucket starts with the state carried forward from earlier buckets.
    """
    combined_df = union_superset(
        [
            versions_df.select(key, time_column, state_column),
            events_df.select(key, time_column),
        ]
    )
    latest_state = F.max(state_column).alias(state_column)
    timeline_df = (
        combined_df.groupBy(key, time_column)
        .agg(latest_state)
        .withColumn("_slot", truncate(time_column, bucket_unit))
    )

    prior_buckets_window = (
        Window.partitionBy(key).orderBy("_slot").rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    bucket_states_df = timeline_df.groupBy(key, "_slot").agg(latest_state)
    initial_states_df = bucket_states_df.withColumn(
        state_column, F.max(state_column).over(prior_buckets_window)
    ).dropna()

    # An initial state has a null time, so it sorts first in its bucket and matches no event.
    running_window = (
        Window.partitionBy(key, "_slot")
        .orderBy(time_column)
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    states_df = union_superset([timeline_df, initial_states_df]).withColumn(
        state_column, F.max(state_column).over(running_window)
    )
    return events_df.join(states_df, [key, time_column], "left").select(
        *events_df.columns, state_column
    )
