"""Tests for data quality checks, audits and column encryption."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.operators import audits, data_tests
from millrace.operators.data_tests import DataTest, DataTestError, run_tests
from millrace.operators.encryption import decrypt, encrypt, generate_key
from millrace.plans import quality, staff
from millrace.plans.staff.extracts import read_extracts
from millrace.plans.staff.privacy import decrypt_id_numbers
from tests.support import assert_rows_equal, column, get_query_plan, read_records


def test_status_reflects_severity_and_thresholds(frame):
    df = frame("x int", (1,), (1,), (1,), (5,), (None,))
    tests = {
        DataTest("broken", data_tests.not_null("missing")): (None, "error"),
        DataTest("unique", data_tests.unique("x")): (1, "fail"),
        DataTest("rows", data_tests.unique("x"), measure="sum(row_count)"): (3, "fail"),
        DataTest("mild", data_tests.not_null("x"), severity="warn"): (1, "warn"),
        DataTest("open", data_tests.in_range("x", high=5)): (0, "pass"),
        DataTest("strict", data_tests.in_range("x", 0, 5, False), fail_above=1): (
            1,
            "warn",
        ),
        DataTest("filtered", data_tests.no_rows_matching(), where="x > 5"): (0, "pass"),
    }
    assert run_tests(df, list(tests)) == [
        (test.name, *result) for test, result in tests.items()
    ]


def test_rerun_overwrites_stored_failures(frame, output):
    test = DataTest("known", data_tests.accepted_values("x", [1]))
    run_tests(frame("x int", (2,), (2,), (None,)), [test], output)
    assert read_records(f"{output}/known") == [{"x": 2, "row_count": 2}]
    run_tests(frame("x int", (1,)), [test], output)
    assert read_records(f"{output}/known") == []


def test_strict_suite_raises_after_running_all_tests(spark, small_tables, output):
    with pytest.raises(DataTestError, match="unique_rating_id"):
        quality.data_test_suite(spark, small_tables, output, strict=True)
    assert read_records(f"{output}/test_failures/ratings/member_exists")


def test_freshness_thresholds_trigger_only_when_exceeded(frame):
    noon = datetime(2024, 1, 1, 12)
    hour = timedelta(hours=1)
    df = frame("at timestamp_ntz", (noon,))

    def get_status(age: timedelta) -> str:
        return (
            audits.check_freshness(df, "at", noon + age, hour, 2 * hour).first().status
        )

    ages = [-hour, hour, 2 * hour, 2 * hour + timedelta(microseconds=1)]
    assert list(map(get_status, ages)) == ["pass", "pass", "warn", "error"]


def test_audit_week_does_not_cross_year_boundary(frame):
    latest = datetime(2025, 1, 2, 8)
    timestamps = [
        latest,
        latest,
        datetime(2025, 1, 1),
        datetime(2024, 12, 31),
        datetime(2024, 1, 2),
        None,
    ]
    df = frame("at timestamp_ntz", *((timestamp,) for timestamp in timestamps))
    assert_rows_equal(audits.recent_changes(df, "at"), [(6, latest, 2, 3, 3)])
    assert_rows_equal(
        audits.recent_changes(df.filter("at IS NULL"), "at"), [(1, None, 0, 0, 0)]
    )


def test_compare_tables_uses_null_safe_set_semantics(frame):
    old_df = frame("x int", (None,), (None,), (1,), (2,))
    new_df = frame("x int", (None,), (3,))
    assert_rows_equal(audits.compare_tables(old_df, new_df), [(2, 2, 1, 1, 3)])


def test_open_ended_interval_overlaps_next_interval(frame):
    df = frame(
        "k int, id int, lo int, hi int", (1, 1, 0, None), (1, 2, 5, 6), (1, 3, 6, None)
    )
    invalid_df = audits.find_invalid_intervals(df, ["k"], "lo", "hi", "id")
    assert_rows_equal(invalid_df.select("id", "problem"), [(1, "overlap")])


def test_decrypt_requires_correct_key_and_untampered_ciphertext(frame):
    key = generate_key()
    df = frame("text string", ("same",), ("same",), ("",), (None,))
    encrypted_df = encrypt(df, ["text"], key)
    assert len(set(map(str, column(encrypted_df, "text")))) == 4
    assert_rows_equal(decrypt(encrypted_df, ["text"], key), df)
    tampered_df = encrypted_df.withColumn("text", F.concat("text", F.lit(b"!")))
    for result_df in (
        decrypt(encrypted_df, ["text"], generate_key()),
        decrypt(tampered_df, ["text"], key),
    ):
        assert column(result_df, "text") == [None] * 4


def test_plaintext_column_is_dropped_and_key_is_absent_from_query_plan(
    spark, small_tables
):
    key = generate_key()
    encrypted_df = staff.protect_id_numbers(spark, small_tables, key)
    assert "nationalidnumber" not in encrypted_df.columns
    decrypted_df = decrypt_id_numbers(encrypted_df, key)
    original_df = read_extracts(spark, small_tables)
    assert_rows_equal(decrypted_df.select(original_df.columns), original_df)
    decrypted_df.collect()
    assert (
        key.hex()
        not in (
            get_query_plan(decrypted_df, "extended") + get_query_plan(decrypted_df)
        ).lower()
    )
