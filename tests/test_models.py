"""Tests for model dependency ordering and selective builds."""

import random
from pathlib import Path

import pytest

from millrace.operators.data_tests import DataTest, DataTestError, no_rows_matching
from millrace.operators.dependencies import (
    DependencyGraph,
    DependencyError,
    ModelSelection,
)
from millrace.operators.models import Model, build_and_test_models, build_models
from millrace.plans import quality, sales
from millrace.plans.expected import load_expected_sql
from millrace.plans.quality.gated import REVIEW_MODELS
from millrace.workspace import Workspace
from tests.support import assert_matches_sql, assert_rows_equal, column, failing

INPUTS = {
    "a": ["raw"],
    "b": ["a"],
    "c": ["a", "raw"],
    "d": ["b"],
    "e": ["c", "d"],
    "f": ["raw"],
}


def make_passthrough_model(name: str, parent: str, **kwargs) -> Model:
    return Model(name, lambda df: df, [parent], **kwargs)


def test_dependency_levels_are_independent_of_model_order():
    for seed in range(20):
        graph = DependencyGraph(
            random.Random(seed).sample(list(INPUTS.items()), 6), ["raw"]
        )
        assert graph.by_level() == [["a", "f"], ["b", "c"], ["d"], ["e"]]
    assert DependencyGraph([], []).by_level() == []


@pytest.mark.parametrize(
    ("selection", "names"),
    [
        (ModelSelection(), "abcdef"),
        (ModelSelection(exclude=["a"]), "bcdef"),
        (ModelSelection(["b"]), "b"),
        (ModelSelection(["b"], downstream=True), "bde"),
        (ModelSelection(["a"], downstream=True, exclude=["b"]), "acde"),
        (ModelSelection(["a"], downstream=True, depth=1), "abc"),
        (ModelSelection(["d"], downstream=True, upstream=True), "abde"),
    ],
)
def test_selection_resolves_to_expected_models(selection, names):
    assert DependencyGraph(list(INPUTS.items()), ["raw"]).selected(selection) == set(
        names
    )


@pytest.mark.parametrize(
    ("links", "selection", "complaint"),
    [
        (["xz", "yx", "zy"], ModelSelection(["a"]), "cycle: x -> y -> z -> x"),
        (["xx"], ModelSelection(), "cycle: x -> x"),
        (["xq"], ModelSelection(), r"neither a model nor a source: q \(of x\)"),
        (["xa", "xa"], ModelSelection(), "twice: x"),
        (["xa"], ModelSelection(["a", "q"], exclude=["r"]), "no such models: q, r"),
        (["xa", "yx"], ModelSelection(exclude=["x"]), "neither stored nor selected: x"),
    ],
)
def test_invalid_build_fails_before_writing(spark, output, links, selection, complaint):
    models = [
        make_passthrough_model("a", "raw"),
        *(make_passthrough_model(*link) for link in links),
    ]
    with pytest.raises(DependencyError, match=complaint):
        build_and_test_models(
            Workspace(spark, output), {"raw": spark.range(1)}, models, selection
        )
    assert not Path(output).exists()


def test_gated_build_accepts_models_in_reverse_order(spark, small_tables):
    results_df = quality.gated_model_build(
        spark, small_tables, models=REVIEW_MODELS[::-1]
    )
    assert_matches_sql(
        results_df, small_tables, load_expected_sql()["gated_model_build"]
    )


def test_build_models_accepts_models_in_any_order(spark, output):
    models = [
        make_passthrough_model("last", "middle"),
        make_passthrough_model("middle", "raw", stored=False),
    ]
    model_dfs = build_models(Workspace(spark, output), {"raw": spark.range(1)}, models)
    assert column(model_dfs["last"], "id") == [0]


def test_rebuild_recomputes_only_selected_models(spark, output):
    computed_models = []

    def make_model(name: str, *inputs: str, stored: bool = True) -> Model:
        def build(first_df, *other_dfs):
            computed_models.append(name)
            return first_df.union(*other_dfs) if other_dfs else first_df

        return Model(name, build, inputs, stored)

    def rebuild(source_df, *changed_models: str, exclude=()):
        computed_models.clear()
        return sales.downstream_model_rebuild(
            spark, {"raw": source_df}, output, changed_models, exclude, models=models
        )

    models = [
        make_model("total", "inlined", "kept"),
        make_model("inlined", "base", "other", stored=False),
        make_model("kept", "base"),
        make_model("base", "raw"),
        make_model("other", "raw"),
    ]
    rebuild(spark.range(1))
    report_df = rebuild(spark.range(10), "base", exclude=["kept"]).drop("order_total")
    expected = [
        ("base", 0, 2, 10),
        ("other", 0, 1, 1),
        ("kept", 1, 1, 1),
        ("total", 2, 2, 12),
    ]
    assert_rows_equal(report_df, expected)
    assert computed_models == ["base", "inlined", "total"]

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        rebuild(failing(spark.range(5)), "base")
    assert Workspace(spark, output).table(
        "base"
    ).read().count() == 10 and computed_models == ["base"]


def test_data_test_failure_skips_models_downstream_of_excluded_model(spark, output):
    max_id_test = DataTest("small", no_rows_matching("id > 0"))
    models = [
        make_passthrough_model("c", "b"),
        make_passthrough_model("b", "a"),
        make_passthrough_model("a", "raw", tests=[max_id_test]),
    ]
    sales.downstream_model_rebuild(
        spark, {"raw": spark.range(1)}, output, models=models
    )
    with pytest.raises(DataTestError, match="on a"):
        sales.downstream_model_rebuild(
            spark, {"raw": spark.range(2)}, output, ["a"], ["b"], models=models
        )
    assert [Workspace(spark, output).table(name).label for name in "abc"] == [
        "2",
        "1",
        "1",
    ]
