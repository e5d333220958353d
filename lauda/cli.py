"""Command-line interface to list jobs, run a job, or load or process delivered CSV files."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from lauda.plans.end_to_end import run_end_to_end
from lauda.plans.loading import load_delivery
from lauda.queries import catalog
from lauda.session import build_session
from lauda.sources.corpus import Corpus
from lauda.sources.csv_delivery import CsvFiles, CsvFolder
from lauda.sources.csv_records import HEADERS
from lauda.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    if args.command == "list":
        for name, job in catalog().items():
            settings = " ".join(f"[{setting}]" for setting in _get_setting_names(job))
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]} {settings}".rstrip())
        return 0

    store = TableStore(build_session(), args.output)
    if args.command == "run":
        result_df = _run_job(args.job, args.data, dict(args.set), store)
    else:
        paths = _get_input_paths(args)
        delivery_cls = CsvFiles if paths else CsvFolder
        delivery = delivery_cls(store.spark, paths or args.input, args.null)
        if args.command == "load":
            load_delivery(delivery, store)
            result_df = store.read("load_report")
        else:
            dictionaries = Corpus(store.spark, args.dictionaries or store.root)
            result_df = run_end_to_end(delivery, dictionaries, store)
    result_df.show(args.show, truncate=60)
    print(f"Tables are in {store.root}")
    return 0


def _run_job(
    name: str, data_dir: str, settings: Mapping[str, Any], store: TableStore
) -> DataFrame:
    """Run a job and write its ``result`` table to a subdirectory named after the job."""
    job = catalog()[name]
    job_store = store.child(name)
    if "output_dir" in inspect.signature(job).parameters:
        settings = {**settings, "output_dir": job_store.root}
    return job_store.write("result", job(store.spark, data_dir, **settings))


def _get_setting_names(job: Callable[..., DataFrame]) -> list[str]:
    param_names = inspect.signature(job).parameters
    return [
        name for name in param_names if name not in ("spark", "data_dir", "output_dir")
    ]


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_input_paths(args: argparse.Namespace) -> dict[str, str]:
    return {kind: getattr(args, kind) for kind in HEADERS if getattr(args, kind)}


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lauda", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their settings")

    run_parser = subparsers.add_parser("run", help="run one job on a corpus")
    run_parser.add_argument(
        "job", choices=catalog(), metavar="job", help="a name from 'lauda list'"
    )
    run_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    run_parser.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    load_parser = subparsers.add_parser(
        "load", help="turn CSV files into a corpus for 'lauda run'"
    )
    process_parser = subparsers.add_parser(
        "process", help="take CSV files through to the cleaned exports"
    )
    process_parser.add_argument(
        "--dictionaries", help="corpus with its own class names or stop words"
    )
    for subparser in (load_parser, process_parser):
        subparser.add_argument(
            "input", nargs="?", help="folder of CSV files with the usual names"
        )
        for kind in HEADERS:
            subparser.add_argument(
                f"--{kind}", metavar="PATH", help=f"{kind} file or folder"
            )
        subparser.add_argument(
            "--null",
            action="append",
            default=[],
            metavar="TEXT",
            help="marks a missing value",
        )

    for subparser in (run_parser, load_parser, process_parser):
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )

    args = parser.parse_args(argv)
    if args.command == "run":
        valid_settings = _get_setting_names(catalog()[args.job])
        if unknown_settings := [
            name for name, _ in args.set if name not in valid_settings
        ]:
            run_parser.error(
                f"{args.job} has no setting {', '.join(unknown_settings)}; it has {valid_settings}"
            )
    elif args.command != "list" and bool(args.input) == bool(_get_input_paths(args)):
        parser.error(
            "give either a folder, or paths with --train, --test and --submission"
        )
    return args
