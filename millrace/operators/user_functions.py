"""Run user-defined Python functions (UDFs) on the cluster, passing rows in Arrow batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from millrace.execution import checkpoint_with_metrics
from millrace.operators.joins import join_null_safe


@dataclass(frozen=True)
class ValueFunction:
    """Add the column ``name`` by applying ``function`` to each value of ``column``.

    Nulls are passed to the function as ``None``.
    """

    name: str
    result_type: str
    function: Callable[[Any], Any]
    column: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        scalar_udf = F.udf(self.function, self.result_type, useArrow=True)
        return rows.withColumn(self.name, scalar_udf(self.column))


@dataclass(frozen=True)
class GroupFunction:
    """Add the column ``name`` by grouping on ``keys`` and applying ``function`` to each group.

    The function receives a group's ``inputs`` columns as an Arrow table and returns one result per
    row, as an Arrow array, a pandas Series or a list. The table must fit in one task's memory.

    For larger groups, set ``fold_repeats`` to deduplicate on the inputs. Each distinct row is passed
    once, with its count in the ``copies`` column, and its result is joined back to all duplicates.
    The table size then depends on the cardinality of the inputs rather than the size of the group.
    """

    name: str
    result_type: str
    function: Callable[[pa.Table], Any]
    keys: Sequence[str]
    inputs: Sequence[str]
    fold_repeats: bool = False

    def __call__(self, rows: DataFrame) -> DataFrame:
        if not self.fold_repeats:
            return self._applied(rows, self.inputs)
        join_keys = list(dict.fromkeys([*self.keys, *self.inputs]))
        deduplicated_df = rows.groupBy(*join_keys).agg(F.count("*").alias("copies"))
        checkpointed = checkpoint_with_metrics(
            self._applied(deduplicated_df, [*self.inputs, "copies"]).drop("copies")
        )
        return join_null_safe(rows, checkpointed.for_join(), join_keys)

    def _applied(self, rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        result_field = StructField(self.name, DataType.fromDDL(self.result_type))
        function = self.function
        arrow_type = to_arrow_type(result_field.dataType)

        def apply_to_group(group: pa.Table) -> pa.Table:
            (results,) = pa.table(
                {result_field.name: function(group.select(input_cols))}
            ).columns
            return group.append_column(result_field.name, results.cast(arrow_type))

        return rows.groupBy(*self.keys).applyInArrow(
            apply_to_group, StructType([*rows.schema, result_field])
        )
