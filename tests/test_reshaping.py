"""Tests for ordering, nesting, joins, date spines, metrics and user-defined functions."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from millrace import execution
from millrace.operators.joins import as_of_join
from millrace.operators.latest import latest_per_key
from millrace.operators.metrics import (
    DerivedMetric,
    Metric,
    evaluate_by_period,
    evaluate_trailing,
)
from millrace.operators.nesting import (
    children_as_json,
    collect_sorted,
    json_pages,
    nest,
    unnest,
)
from millrace.operators.ordering import add_sequence_key, with_lead
from millrace.operators.timeseries import date_spine
from millrace.operators.user_functions import GroupFunction, ValueFunction
from millrace.plans import payments, sales
from millrace.plans.expected import load_expected_sql
from tests.support import assert_rows_equal, column, run_sql

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_sequence_keys_are_contiguous_across_partitions(frame, settings):
    settings(NO_COALESCE_CONF)
    values = random.Random(4).sample(range(10_000), 500)
    numbered_df = add_sequence_key(
        frame("x int", *((x,) for x in values)), [F.desc("x")], "n"
    )
    assert_rows_equal(
        numbered_df,
        [(x, i) for i, x in enumerate(sorted(values, reverse=True), start=1)],
    )


def test_with_lead_crosses_block_boundaries(frame, settings):
    settings(NO_COALESCE_CONF)
    group_sizes = {"hot": 40, "lone": 1, None: 8}
    rows = [(key, x) for key, size in group_sizes.items() for x in range(size)]
    assert_rows_equal(
        with_lead(
            frame("k string, x int", *rows),
            ["k"],
            ["x"],
            "x",
            "following",
            block_rows=7,
        ),
        [(key, x, x + 1 if x + 1 < group_sizes[key] else None) for key, x in rows],
    )


def test_latest_per_key_returns_whole_row_and_handles_null_order_value(frame):
    df = frame(
        "k int, at int, x string", (1, 1, "old"), (1, 2, None), (None, None, "only")
    )
    assert_rows_equal(
        latest_per_key(df, ["k"], ["at"]), [(1, 2, None), (None, None, "only")]
    )


def test_collect_sorted_preserves_duplicates_and_nulls(frame):
    df = frame("k int, x int", (1, 2), (1, None), (1, 2), (1, 1))
    assert_rows_equal(
        collect_sorted(df, ["k"], F.col("x"), "xs"), [(1, [None, 1, 2, 2])]
    )


def test_json_arrays_are_ordered_across_pages(frame):
    ids = [10**9, -5, 7, 250_000, 6]
    df = frame("parent int, id bigint", *((1, child_id) for child_id in ids))
    (json_text,) = column(
        children_as_json(df, "parent", "id", F.struct("id"), "all"), "all"
    )
    assert json.loads(json_text) == [{"id": child_id} for child_id in sorted(ids)]


def test_nest_splits_skewed_group_without_losing_rows(frame):
    duplicates = [(None, "copy", 0)] * 600
    df = frame("day int, kind string, x int", *duplicates, (1, "a", 1), (1, "b", 2))
    nested_df = nest(df, {"kinds": ["day"], "items": ["kind"]}, max_rows=100)
    assert_rows_equal(
        nested_df.where("day = 1"), [(1, 0, [("a", [(1,)]), ("b", [(2,)])])]
    )
    assert max(column(nested_df, F.size(F.flatten("kinds.items")))) == 100
    assert_rows_equal(unnest(nested_df, "kinds", "items"), df)


def test_unnesting_payments_restores_flat_rows(spark, rough_tables):
    flat_df = unnest(payments.payments_nested(spark, rough_tables), "kinds", "payments")
    expected = run_sql(rough_tables, load_expected_sql()["payments_partitioned"])
    assert_rows_equal(flat_df, expected.select(flat_df.columns))


def test_as_of_join_matches_brute_force_lookup(frame):
    rng = random.Random(5)

    def generate_key_and_timestamp() -> tuple[int, datetime]:
        minutes = rng.randrange(0, 800, 20)
        return rng.choice([1, 1, 2, 3]), datetime(2024, 1, 1) + timedelta(
            minutes=minutes
        )

    def find_expected_seq(key: int | None, as_of: datetime) -> int | None:
        candidates = [
            state["seq"]
            for k, valid_from, state in versions
            if k == key and valid_from <= as_of
        ]
        return max(candidates, default=None)

    versions = [(*generate_key_and_timestamp(), {"seq": seq}) for seq in range(30)]
    events = [generate_key_and_timestamp() for _ in range(200)] + [
        (key, datetime(2025, 1, 1)) for key in (None, 9)
    ]
    joined_df = as_of_join(
        frame("k int, at timestamp_ntz", *events),
        frame("k int, at timestamp_ntz, state struct<seq: int>", *versions),
        "k",
        "at",
        "state",
    )
    expected = [(*event, find_expected_seq(*event)) for event in events]
    assert_rows_equal(joined_df.select("k", "at", "state.seq"), expected)


def test_date_spine_generates_months_and_rejects_reversed_range(spark):
    months_df = date_spine(spark, date(2023, 12, 31), date(2024, 2, 1), "month")
    assert column(months_df, "day") == [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        date_spine(spark, date(2024, 1, 2), date(2024, 1, 1))


def test_metrics_evaluate_by_period_and_reject_trailing_distinct_count(frame):
    df = frame("day date, x int", (date(2024, 1, 1), 4), (date(2024, 3, 31), 4))
    metrics = [
        Metric("kinds", "count_distinct", "x"),
        Metric("large", "sum", "x", where="x > 9"),
        DerivedMetric("both", "kinds + large"),
    ]
    quarterly_df = evaluate_by_period(df, metrics, "day", ["quarter"])
    assert_rows_equal(quarterly_df, [("quarter", date(2024, 1, 1), 1, 0, 1)])
    with pytest.raises(ValueError, match="kinds"):
        evaluate_trailing(df, metrics, "day", 7)


def test_rfm_recency_can_use_last_order_date(spark, small_tables):
    rfm_df = sales.customer_rfm(spark, small_tables, recency_from="last")
    sql = load_expected_sql()["customer_rfm"].replace(
        "min(o_orderdate)", "max(o_orderdate)"
    )
    assert_rows_equal(rfm_df, run_sql(small_tables, sql))


@pytest.mark.parametrize("broadcast_bytes", [0, execution.BROADCAST_BYTES])
def test_group_function_receives_counts_for_deduplicated_rows(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", broadcast_bytes)

    def compute_share_of_total(group):
        total = pc.sum(pc.multiply(group["x"], group["copies"])).as_py()
        return group.to_pandas()["x"] / total

    row_exceeding_double_precision = (None, 2**60 + 1)
    df = frame(
        "k string, x bigint",
        ("a", 1),
        ("a", 1),
        ("a", 2),
        row_exceeding_double_precision,
        (None, None),
    )
    shares_df = GroupFunction(
        "share", "double", compute_share_of_total, ["k"], ["x"], fold_repeats=True
    )(df)
    labeled_df = ValueFunction("label", "string", lambda key: key or "none", "k")(
        shares_df
    )
    assert_rows_equal(
        labeled_df.select("label", "share"),
        [("a", 0.25), ("a", 0.25), ("a", 0.5), ("none", 1.0), ("none", None)],
    )


def test_group_function_receives_duplicate_rows_by_default(frame):
    def compute_mean(group):
        return [pc.mean(group["x"]).as_py()] * len(group)

    df = frame("k string, x int", *((None, x) for x in (1, 1, 1, 9)))
    assert (
        column(GroupFunction("mean", "double", compute_mean, ["k"], ["x"])(df), "mean")
        == [3.0] * 4
    )


def test_json_pages_paginates_by_position_within_parent(frame):
    df = frame(
        "parent int, id bigint", (1, 5), (1, 10**12), *((2, 7**n) for n in range(5))
    )
    expected = [
        (1, 0, '[{"id":5},{"id":1000000000000}]'),
        (2, 0, '[{"id":1},{"id":7}]'),
        (2, 1, '[{"id":49},{"id":343}]'),
        (2, 2, '[{"id":2401}]'),
    ]
    assert_rows_equal(
        json_pages(df, "parent", "id", F.struct("id"), per_page=2), expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_nested_parts_are_independent_of_input_partitioning(frame, partitions):
    df = frame("day int, x int", *((1, x) for x in range(25))).repartition(partitions)
    parts_df = nest(df, {"items": ["day"]}, max_rows=10).select("part_no", "items.x")
    assert_rows_equal(
        parts_df,
        [(part, list(range(25))[part * 10 : part * 10 + 10]) for part in range(3)],
    )
