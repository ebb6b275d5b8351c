"""Tests for the command-line interface."""

import inspect
import json
from datetime import date

import pytest

from millrace.cli import build_parser, discover_jobs, main
from millrace.streaming.running import Pace
from tests.support import list_data_files, read_records


@pytest.mark.parametrize("name", discover_jobs())
def test_job_help_lists_required_parameters(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    usage = capsys.readouterr().out
    _, *parameters = inspect.signature(discover_jobs()[name]).parameters.values()
    assert all(p.name in usage for p in parameters if p.default is p.empty)


def test_arguments_are_converted_to_parameter_types():
    parse_args = build_parser().parse_args
    load_args = parse_args(["lakehouse_load", "in", "out", "2024-01-02", "a", "b"])
    assert (load_args.run_date, load_args.keys) == (date(2024, 1, 2), ["a", "b"])
    stream_args = parse_args(
        ["ratings_enriched", "in", "--pace", '{"every": "5 seconds"}']
    )
    assert stream_args.pace == Pace(every="5 seconds")


def test_job_runs_with_config_from_file(spark, small_tables, tmp_path, output, capsys):
    config_path = tmp_path / "store.json"
    config_path.write_text(
        json.dumps({"format": "csv", "options": {"path": f"{tmp_path}/store"}})
    )
    main(
        [
            "--save",
            output,
            "hail_top_routes",
            small_tables,
            "--top",
            "2",
            "--store",
            f"@{config_path}",
        ]
    )
    assert [row["place"] for row in read_records(output)] == [1, 2]
    assert list_data_files(tmp_path / "store")
    assert "pulocationid" in capsys.readouterr().out
