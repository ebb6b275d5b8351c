"""String aggregations with deterministic ordering. Groups with no non-null values return null.

Each group's values are collected in memory, so reduce large groups first, as ``top_per_key`` does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column


def join_distinct(text: ColumnOrName, separator: str = ",") -> Column:
    """Concatenate a group's distinct strings in ascending code point order."""
    return F.when(
        F.count(text) > 0, F.array_join(F.sort_array(F.collect_set(text)), separator)
    )


def join_ordered(
    text: ColumnOrName, order: ColumnOrName, separator: str = ","
) -> Column:
    """Concatenate a group's strings, sorted ascending by ``order``."""
    entries = F.collect_list(
        F.struct(as_column(order).alias("at"), as_column(text).alias("text"))
    )
    return F.when(
        F.count(text) > 0, F.array_join(F.sort_array(entries)["text"], separator)
    )
