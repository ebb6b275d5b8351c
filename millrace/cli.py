"""Command-line interface: one subcommand per job, with the job's parameters as its arguments."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from millrace import plans
from millrace.session import build_session
from millrace.sources.databases import Database
from millrace.streaming.consumers import ConsumerGroup
from millrace.streaming.topics import BrokerTopic, FolderTopic, Source, Subscription

Job = Callable[..., DataFrame]

_EPILOG = """Settings such as a database, a store or a pace are JSON objects. Write @FILE to read
one from a file, which keeps passwords out of the process list. A key is always given as a file.
The source of a stream job is a data folder, or an object that gives a topic per table. A topic is a
folder, an object with its "path" and "partitions", or one with a broker's "servers" and a "name".
To read a folder as a consumer group, add "group" and "starting"."""

_PARSERS: dict[object, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    bytes: lambda path: Path(path).read_bytes(),
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs exported by the subpackages of ``millrace.plans``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        importlib.import_module(module.name) for module in modules if module.ispkg
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all jobs, skipping parameters that can only be passed from Python."""
    parser = argparse.ArgumentParser(prog="millrace", epilog=_EPILOG)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        command = commands.add_parser(
            name, help=summary, description=description, epilog=_EPILOG
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and print or save its result."""
    args = vars(build_parser().parse_args(argv))
    job_name, cores, num_rows, save_dir = (
        args.pop(key) for key in ("job", "local", "show", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = build_session(cores)
    result_df = discover_jobs()[job_name](spark, **args)
    if save_dir:
        result_df.write.parquet(save_dir)
        result_df = spark.read.parquet(save_dir)
    if num_rows:
        result_df.show(num_rows)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _get_argument_options(parameter.annotation)
    if options is None:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(flag, default=parameter.default, help=help_text, **options)


def _get_argument_options(annotation: Any) -> dict[str, Any] | None:
    """Return the ``argparse`` options for a type annotation, or None if it is unsupported."""
    if annotation == Source:
        return {"type": _source}
    if annotation == str | Database:
        return {
            "type": lambda text: (
                Database(**_json_object(text)) if _is_json(text) else text
            )
        }
    if annotation in (BrokerTopic, FolderTopic, Subscription):
        return {
            "type": lambda text: _topic(_json_object(text) if _is_json(text) else text)
        }
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _get_argument_options(type_args[0])
    if annotation is bool:
        return {"action": "store_true"}
    if annotation in _PARSERS:
        return {"type": _PARSERS[annotation]}
    if origin is Sequence and type_args[0] in _PARSERS:
        return {"type": _PARSERS[type_args[0]], "nargs": "+"}
    if annotation == Mapping[str, str]:
        return {"type": _json_object, "metavar": "JSON"}
    if dataclasses.is_dataclass(annotation):
        return {
            "type": lambda text: annotation(**_json_object(text)),
            "metavar": "JSON",
        }
    return None


def _source(text: str) -> Source:
    if not _is_json(text):
        return text
    return {table: _topic(topic) for table, topic in _json_object(text).items()}


def _topic(config: str | dict[str, Any]) -> Subscription:
    if isinstance(config, str):
        return FolderTopic(config)
    if "servers" in config:
        return BrokerTopic(**config)
    if "group" not in config:
        return FolderTopic(**config)
    group = config.pop("group")
    starting_offsets = config.pop("starting", "earliest")
    return ConsumerGroup(FolderTopic(**config), group, starting_offsets)


def _is_json(text: str) -> bool:
    return text.startswith(("{", "@"))


def _json_object(text: str) -> dict[str, Any]:
    return json.loads(
        Path(text[1:]).read_text("utf-8") if text.startswith("@") else text
    )
