"""Assign rows to shards by vector bin packing, balancing bytes, tokens and row counts together.

Groups are assigned in descending order of their largest demand. Among the shards with enough byte
capacity, each group goes to the one that maximizes the dot product of its demand and the remaining
capacity (Panigrahy et al., 2011).

The heuristic is sequential, so it runs in two stages. The few heavy groups are assigned first. The
rest are hashed into buckets (lanes), each of which gets a share of every shard's remaining capacity
and fills it independently in a streaming pass. Memory use does not grow with the number of groups.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import (
    MeasuredCheckpoint,
    CheckpointScope,
    broadcast_if_small,
    eager_shuffle_cleanup,
    create_small_dataframe,
)
from millrace.functions.columns import named
from millrace.operators.ordering import add_sequence_key

_DIMENSIONS = ("bytes", "tokens", "records")
_MAX_LANES = 1024
# A group is heavy if a lane's share of a shard cannot fit this many groups of its size.
_LIGHT_GROUPS_PER_SHARE = 4


def pack_shards(
    rows: DataFrame,
    shards: int,
    *,
    group: str,
    size: str,
    tokens: str,
    key: str = "doc_id",
    groups_per_lane: int = 20_000,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (contiguous position within the shard) columns.

    ``size`` and ``tokens`` name the byte and token count columns; nulls count as 0. Rows with the
    same ``group`` value (including null) get consecutive slots in one shard, ordered by ``key``.
    Bytes are balanced as evenly as grouping allows: a shard exceeds its target by less than the
    largest group (per lane, if there are several). Token and row counts are then balanced on a
    best-effort basis. To split a group larger than a shard, use a finer-grained ``group`` column.

    Duplicate rows each get a slot, and empty input gives empty output. Existing ``shard`` and
    ``slot`` columns are replaced. The result is independent of input order and partitioning: ties
    go to the lowest shard id.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    spark = rows.sparkSession
    sized_rows = rows.select(
        F.struct(*map(named, rows.columns)).alias("row"),
        named(key).alias("key"),
        F.xxhash64(named(group)).alias("group"),
        F.coalesce(named(size), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(named(tokens), F.lit(0)).cast("bigint").alias("tokens"),
        F.lit(1).alias("records"),
    )
    with eager_shuffle_cleanup(spark), CheckpointScope(spark) as scope:
        checkpoint = scope.keep(
            sized_rows, **{name: F.sum(name) for name in _DIMENSIONS}
        )
        capacity = {
            name: (checkpoint.figures[name] or 1) / shards for name in _DIMENSIONS
        }
        items = checkpoint.rows
        demands = [(F.sum(name) / capacity[name]).alias(name) for name in _DIMENSIONS]
        weight = F.greatest(*_DIMENSIONS)
        groups = scope.keep(
            items.groupBy("group").agg(*demands).withColumn("weight", weight)
        )
        assignments = scope.keep(
            _assign_groups_to_shards(groups, shards, groups_per_lane)
        ).rows
        numbered = add_sequence_key(
            items.join(assignments, "group"), ["shard", "group", "key"], "number"
        )

    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("number - first"))
    )
    with_offsets = numbered.join(
        broadcast_if_small(shard_offsets, size=16 * shards), "shard"
    )
    return with_offsets.select(row.alias("row")).select("row.*")


def place(demand: np.ndarray, capacity: np.ndarray) -> int:
    """Choose a shard for one group and subtract ``demand`` from its remaining ``capacity`` in place.

    If no shard has enough byte capacity, choose the one with the smallest overflow.
    """
    fits = capacity[:, 0] >= demand[0]
    shard = (
        np.where(fits, capacity @ demand, -np.inf) if fits.any() else capacity[:, 0]
    ).argmax()
    capacity[shard] -= demand
    return int(shard)


def _assign_groups_to_shards(
    groups: MeasuredCheckpoint, shards: int, groups_per_lane: int
) -> DataFrame:
    """Return the ``shard`` for each ``group``. Demands are in units of one shard's capacity."""
    num_lanes = min(max(1, math.ceil(groups.count / groups_per_lane)), _MAX_LANES)
    # Each dimension sums to ``shards``, so at most 12 * shards * num_lanes groups are heavy.
    is_heavy = F.col("weight") > 1 / (num_lanes * _LIGHT_GROUPS_PER_SHARE)
    heavy = groups.rows.filter(is_heavy).toArrow()
    heavy = heavy.sort_by([("weight", "descending"), ("group", "ascending")])
    capacity = np.ones((shards, len(_DIMENSIONS)))
    shard_ids = [place(demand, capacity) for demand in _get_demand_matrix(heavy)]

    light = groups.rows.filter(~is_heavy).withColumn(
        "lane", F.pmod("group", F.lit(num_lanes))
    )
    schema = "group long, shard int"
    heavy_assignments = create_small_dataframe(
        light.sparkSession, zip(heavy["group"].to_pylist(), shard_ids), schema
    )
    return heavy_assignments.union(
        _fill_lanes(light, num_lanes, np.maximum(capacity, 1e-12), schema)
    )


def _fill_lanes(
    groups: DataFrame, num_lanes: int, capacity: np.ndarray, schema: str
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _DIMENSIONS]
    totals = groups.groupBy("lane").agg(*sums).toArrow()
    # Round off floating-point differences caused by summation order.
    lane_demands = dict(
        zip(totals["lane"].to_pylist(), _get_demand_matrix(totals).round(7))
    )
    shares = capacity / capacity.sum(axis=0)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = lane_capacity = None
        for batch in batches:
            shard_ids = []
            for lane, demand in zip(
                batch["lane"].to_pylist(), _get_demand_matrix(batch)
            ):
                if lane != current_lane:
                    current_lane = lane
                    lane_capacity = shares * lane_demands[lane]
                shard_ids.append(place(demand, lane_capacity))
            yield pa.record_batch(
                {"group": batch["group"], "shard": pa.array(shard_ids, pa.int32())}
            )

    sorted_groups = groups.repartition(num_lanes, "lane").sortWithinPartitions(
        "lane", F.desc("weight"), "group"
    )
    return sorted_groups.mapInArrow(assign_shards, schema)


def _get_demand_matrix(groups: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS])
