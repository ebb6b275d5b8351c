"""Operations that need a global ordering, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.execution import (
    CheckpointScope,
    broadcast_if_small,
    checkpoint,
    create_small_dataframe,
)
from millrace.functions.columns import ColumnOrName
from millrace.functions.numbers import floor_divide
from millrace.operators.joins import join_null_safe


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a leading 1-based rank column ``place``.

    Each task keeps its local top ``k``; only the final ``k`` rows are ranked in one partition.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def add_sequence_key(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a gapless, 1-based row number ordered by ``order_by``.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. Partition boundaries are sampled and could change on a task retry, so the
    sorted rows are checkpointed before the partitions are counted.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_number = [], 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_number - min_id))
        next_number += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return sorted_df.join(
        broadcast_if_small(offsets_df, size=16 * len(offsets)), "_range"
    ).select(*df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col))


def add_group_sequence(
    df: DataFrame,
    group_col: str,
    output_col: str,
    start_numbers: Sequence[int],
    checkpoints: CheckpointScope,
) -> tuple[DataFrame, list[int]]:
    """Add a gapless sequence number per group, in input order, for a small number of groups.

    ``group_col`` holds indexes into ``start_numbers``, which gives each group's first number. Also
    returns each group's next unused number. There is no shuffle, so groups can be any size: rows
    are numbered within each partition, then offset by the group's row count in preceding partitions.
    """
    indexed_df = df.withColumn("_arrival", F.monotonically_increasing_id())
    id_cols = {
        "_task": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = indexed_df.sortWithinPartitions(group_col, "_arrival").drop("_arrival")
    checkpointed_df = checkpoints.keep(sorted_df.withColumns(id_cols)).rows
    partition_stats = (
        checkpointed_df.groupBy("_task", group_col)
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )
    offsets, next_numbers = [], list(start_numbers)
    for partition_id, group_index, min_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, group_index, next_numbers[group_index] - min_id))
        next_numbers[group_index] += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, f"_task int, {group_col} int, _shift bigint"
    )
    joined_df = checkpointed_df.join(
        broadcast_if_small(offsets_df, size=24 * len(offsets)), ["_task", group_col]
    )
    return (
        joined_df.select(*df.columns, F.expr("_serial + _shift").alias(output_col)),
        next_numbers,
    )


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    block_size: int = 2**16,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_col``, which must hold distinct integers.

    A plain ``row_number`` sorts all rows of a key in one task. This numbers rows within blocks of
    ``block_size`` values of ``order_col``, then offsets by the key's row count in preceding blocks.
    """
    blocks_df = df.withColumn("_block", floor_divide(F.col(order_col), block_size))
    block_keys = [*keys, "_block"]
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets_df = (
        blocks_df.groupBy(block_keys)
        .count()
        .withColumn("_shift", running_count - F.col("count"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(block_keys).orderBy(order_col)
    )
    nonzero_offsets_df = offsets_df.filter("_shift > 0").drop("count")
    joined_df = join_null_safe(
        blocks_df.withColumn(output_col, block_row_number),
        nonzero_offsets_df,
        block_keys,
        "left",
    )
    return joined_df.select(
        *df.columns,
        (F.coalesce("_shift", F.lit(0)) + F.col(output_col)).alias(output_col),
    )


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
    block_rows: int = 1_000,
) -> DataFrame:
    """Add ``value_col`` from the next row with the same key, or null for a key's last row.

    A plain ``lead`` sorts all rows of a key in one task. This splits the sorted table into
    equal-sized blocks regardless of key, each overlapping the next block by one row.
    """
    numbered_df = add_sequence_key(df, [*keys, *order_by], "_number")
    row_block = floor_divide(F.col("_number"), block_rows)
    previous_row_block = floor_divide(F.col("_number") - 1, block_rows)
    blocks_df = numbered_df.withColumn(
        "_block", F.explode(F.sequence(previous_row_block, row_block))
    )

    window = Window.partitionBy("_block").orderBy("_number")
    is_same_key = F.lead(F.struct(*keys)).over(window) == F.struct(*keys)
    lead_df = blocks_df.withColumn(
        output_col, F.when(is_same_key, F.lead(value_col).over(window))
    )
    return lead_df.filter(F.col("_block") == row_block).select(*df.columns, output_col)
