"""Filter interaction audit: what each pipeline filter removes under every possible ordering.

All filters are evaluated once per document, and the documents in each group (``part``) are counted
by the combination of filters they fail. The counts form a tensor with one pass/fail axis per
filter. Each metric for each ordering is then a single tensor contraction that selects pass, fail or
both along each axis, so the corpus is scanned once regardless of the number of orderings.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.execution import checkpoint
from millrace.functions.columns import is_true, named
from millrace.llm.corpus import text_or_empty

# Seven filters have 5,040 orderings.
MAX_FILTERS = 7

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_STEP_FIELDS = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()}
_METRICS = ("kept", "removed", "redundant", "unique_fails")


def evaluate_text_filters(
    docs: DataFrame,
    predicates: Mapping[str, Callable[[Column], Column]],
    *,
    part: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``part``, a ``fails`` struct of results and ``later_copy`` for each row.

    Each predicate receives the full text, with null as empty, and returns true if it fails. A row
    is a ``later_copy`` if a row with a smaller id, in any group, has the same text. Rows with the
    smallest id are never flagged, even if duplicated, and rows with a null id neither are flagged
    nor cause others to be. Other columns are dropped, and empty input gives empty output.

    Texts are compared by SHA-256 and never shuffled. Each text's smallest id is joined back on both
    digest and id, so a large group of duplicates does not skew the join.
    """
    content = text_or_empty(text)
    evaluated = checkpoint(
        docs.select(
            named(key).cast("bigint").alias("doc_id"),
            named(part).alias("part"),
            F.struct(
                *(
                    predicate(content).alias(name)
                    for name, predicate in predicates.items()
                )
            ).alias("fails"),
            F.unhex(F.sha2(content, 256)).alias("digest"),
        )
    )
    first_ids = evaluated.groupBy("digest").agg(
        F.expr("min(doc_id) AS doc_id"), F.expr("true AS first")
    )
    is_duplicate = F.isnotnull("doc_id") & F.isnull("first")
    return evaluated.join(first_ids, ["digest", "doc_id"], "left").select(
        "doc_id", "part", "fails", is_duplicate.alias("later_copy")
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    *,
    part: str,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps each filter name to its failure condition. ``filter_order`` is the names joined
    by ``separator``. Each step applies the filter ``filter_name`` and reports these counts:

    - ``kept``: rows remaining after the step, and ``removed``: rows it drops;
    - ``redundant``: rows that fail this filter but were dropped by an earlier step;
    - ``unique_fails``: rows that fail only this filter;
    - one column per name in ``losses``: removed rows that meet that condition;
    - ``shapley``: rows this filter removes, summed over all orderings. Dividing by the number of
      orderings gives the filter's Shapley value, its fair share of all removed rows.

    Null conditions are false, and a null ``part`` becomes the empty string. Duplicate rows all
    count, other columns are ignored, and empty input gives empty output. Each task holds one
    group's counts at a time.
    """
    names, losses = list(filters), dict(losses or {})
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, not {len(names)}")
    metric_fields = dict.fromkeys([*_METRICS, *losses, "shapley"], pa.int64())
    schema = pa.schema(_STEP_FIELDS | metric_fields | {"filter_name": pa.string()})

    def audit_group(cells: pa.Table) -> pa.Table:
        counts = np.array(cells["counts"].to_pylist())
        tensor = np.zeros((2 ** len(names), counts.shape[1]), np.int64)
        tensor[cells["cell"].to_numpy()] = counts
        columns = _steps(tensor.reshape(*[2] * len(names), -1), names, separator)
        return pa.table(
            [pa.repeat(cells["part"][0], len(columns[0])), *columns], schema=schema
        )

    fail_bits = (
        is_true(filters[name]).cast("int") * 2**bit
        for bit, name in enumerate(names[::-1])
    )
    conditions = [F.lit(True), *losses.values()]
    bucketed = df.select(
        F.coalesce(named(part).cast("string"), F.lit("")).alias("part"),
        sum(fail_bits).alias("cell"),
        F.array(*conditions).alias("marks"),
    )
    counts = F.array(*(F.count_if(F.col("marks")[i]) for i in range(len(conditions))))
    cells = bucketed.groupBy("part", "cell").agg(counts.alias("counts"))
    return cells.groupBy("part").applyInArrow(audit_group, from_arrow_schema(schema))


def _steps(tensor: np.ndarray, names: Sequence[str], separator: str) -> list[Sequence]:
    """Compute the columns after ``part``. The last tensor axis holds the total, then each loss."""
    axes = list(range(len(names)))
    orders = np.array(list(permutations(axes)))
    step_filters = orders.ravel()
    steps = np.tile(axes, len(orders))
    # For each step of each ordering, whether a filter runs before (0), at (1) or after (2) it.
    relative_positions = 1 + np.sign(
        orders.argsort().repeat(len(axes), axis=0) - steps[:, None]
    )
    loss_axis, step_axis = len(axes), len(axes) + 1

    def count_rows(before: tuple, current: tuple, after: tuple) -> np.ndarray:
        selectors = np.array([before, current, after])[relative_positions]
        operands = chain.from_iterable(
            (selectors[:, axis], [step_axis, axis]) for axis in axes
        )
        return np.einsum(tensor, [*axes, loss_axis], *operands, [loss_axis, step_axis])

    removed, *loss_counts = count_rows(_PASS, _FAIL, _ALL)
    shapley = np.array([removed[step_filters == axis].sum() for axis in axes])
    return [
        [
            separator.join(names[axis] for axis in order)
            for order in orders
            for _ in axes
        ],
        steps + 1,
        count_rows(_PASS, _PASS, _ALL)[0],
        removed,
        count_rows(_ALL, _FAIL, _ALL)[0] - removed,
        count_rows(_PASS, _FAIL, _PASS)[0],
        *loss_counts,
        shapley[step_filters],
        [names[axis] for axis in step_filters],
    ]
