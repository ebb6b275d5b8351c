"""Tests for the filter order audit, compared with applying the filters sequentially."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.expected import get_corpus_sql
from millrace.llm.filter_audit import audit_filters, evaluate_text_filters
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force(rows: list[dict], filter_names: list[str]) -> list[tuple]:
    results = []
    for site in {row["site"] or "" for row in rows}:
        site_rows, steps = [row for row in rows if (row["site"] or "") == site], []
        for order in permutations(filter_names):
            remaining, already_removed = site_rows, []
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if row[name]]
                remaining = [row for row in remaining if not row[name]]
                redundant = sum(bool(row[name]) for row in already_removed)
                unique = sum(
                    [other for other in filter_names if row[other]] == [name]
                    for row in site_rows
                )
                good_removed = sum(bool(row["good"]) for row in removed)
                counts = len(remaining), len(removed), redundant, unique, good_removed
                steps.append((">".join(order), step, *counts, name))
                already_removed += removed
        for *metrics, name in steps:
            shapley = sum(step[3] for step in steps if step[-1] == name)
            results.append((site, *metrics, shapley, name))
    return results


@pytest.mark.parametrize("names", [["cell"], ["cell", "marks", "counts", "part"]])
def test_audit_matches_sequential_filtering_for_every_order(frame, names):
    rng, columns = random.Random(0), [*names, "good"]
    rows = [
        {"site": rng.choice(["a", "a", "b", "", None])}
        | {name: rng.choice([True, False, False, None]) for name in columns}
        for _ in range(400)
    ]
    schema = ", ".join(["site string", *(f"{name} boolean" for name in columns)])
    audit_df = audit_filters(
        frame(schema, *(row.values() for row in rows)),
        {name: F.col(name) for name in names},
        part="site",
        losses={"good_lost": F.col("good")},
        separator=">",
    )
    assert_rows_equal(audit_df, brute_force(rows, names))


def test_job_matches_sql_on_sample_and_edge_case_rows(
    spark, frame, small_tables, tmp_path
):
    distinct_words = [f"w{i}" for i in range(100)]
    texts = [
        None,
        "",
        *(
            " ".join(distinct_words[:count] + ["w0"] * (100 - count))
            for count in (79, 80, 100)
        ),
        "\v".join(distinct_words[:99]),
        "A" + "😀" * 9,
        "A" + "É" * 8,
        "a|b",
        generate_text(0, 200_000),
    ]
    rows = [(1_000 + i, text, f"l{i}") for i, text in enumerate(texts)]
    rows += [
        (None, "twice", None),
        (-1, "twice", ""),
        (-1, "twice", None),
        (2_000, "twice", "en"),
    ]
    sample_df = spark.read.parquet(f"{small_tables}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    docs_df = sample_df.union(frame("doc_id long, text string, lang string", *rows))
    docs_df = with_conflicting_columns(docs_df, "part", "fails", "digest", "good")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    dirty_labels_df = frame(
        "doc_id long, quality int, toxic int", (-1, 1, None), (-1, 1, 0), (None, 1, 1)
    )
    labels_df = spark.read.parquet(f"{small_tables}/labels.parquet").union(
        dirty_labels_df
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    audit_df = jobs.filter_interactions(spark, str(tmp_path))
    assert_matches_sql(audit_df, str(tmp_path), get_corpus_sql("filter_interactions"))


def test_handles_empty_input_and_requires_at_least_one_filter(documents):
    evaluated_df = evaluate_text_filters(
        documents(), {"blank": lambda text: text == ""}, part="text"
    )
    assert (
        audit_filters(evaluated_df, {"copy": F.col("later_copy")}, part="part").count()
        == 0
    )
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(evaluated_df, {}, part="part")
