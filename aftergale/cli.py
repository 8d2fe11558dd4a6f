"""Command-line interface: ``python -m aftergale`` or ``spark-submit aftergale/__main__.py``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from aftergale.errors import InputError
from aftergale.plans.context import Results, Study
from aftergale.plans.incremental import apply_delivery, load_temperature_years
from aftergale.plans.ingest import RawSources, import_sources
from aftergale.plans.raw_panel import build_panel_from_files
from aftergale.queries.catalogue import all_queries
from aftergale.session import build_session
from aftergale.sources.files import read_files
from aftergale.sources.tables import Tables
from aftergale.sources.yearly import require_years
from aftergale.storage.publishing import roll_back
from aftergale.study import STUDY_YEARS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aftergale").setLevel(logging.INFO)
    try:
        arguments.action(spark or build_session(arguments.master), arguments)
    except InputError as error:
        print(f"aftergale: {error}", file=sys.stderr)
        return 1
    return 0


def year_span(text: str) -> range:
    """Parse ``2006-2022`` or ``2010`` into a range of years that includes both endpoints."""
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise ValueError(text)
    return years


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.query]
    options = {"output_dir": arguments.output, "years": arguments.years}
    accepted_params = options.keys() & inspect.signature(query).parameters.keys()
    result_df = query(
        spark, arguments.input, **{name: options[name] for name in accepted_params}
    )
    if "output_dir" not in accepted_params:
        result_df = Results(spark, arguments.output).store(arguments.query, result_df)
    result_df.show(truncate=60)


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    raw_sources = RawSources(
        *(getattr(arguments, source.name) for source in fields(RawSources))
    )
    import_sources(raw_sources, Results(spark, arguments.output), arguments.years)


def _run_panel_from_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    files = (read_files(spark, paths) for paths in (arguments.deaths, arguments.winds))
    study = Study(spark, arguments.input, arguments.years)
    build_panel_from_files(*files, study, Results(spark, arguments.output)).show(
        truncate=60
    )


def _run_apply_delivery(spark: SparkSession, arguments: argparse.Namespace) -> None:
    study = Study(spark, arguments.input, arguments.years)
    delivery = Tables(spark, arguments.records)
    results = Results(spark, arguments.output)
    apply_delivery(study, results, arguments.name, delivery).show(truncate=60)


def _run_load_temperature(spark: SparkSession, arguments: argparse.Namespace) -> None:
    daily_df = Tables(spark, arguments.input).daily_temperature
    # Loading a year with no readings would erase its stored data, which is rarely intended.
    require_years(daily_df, arguments.file_years)
    load_temperature_years(
        Results(spark, arguments.output), daily_df, arguments.file_years
    )


def _run_rollback(spark: SparkSession, arguments: argparse.Namespace) -> None:
    roll_back(spark, *map(Results(spark, arguments.output).path, arguments.results))


def _run_recover(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in Results(spark, arguments.output).recover():
        print(f"published {path}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aftergale")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the queries")

    run_cmd = commands.add_parser("run", help="run a query and store its result")
    run_cmd.add_argument("query", choices=all_queries(), metavar="query")
    run_cmd.set_defaults(action=_run_job)

    import_cmd = commands.add_parser(
        "import", help="turn raw files into a folder of input tables"
    )
    for source in fields(RawSources):
        import_cmd.add_argument(f"--{source.name}", metavar="PATH")
    import_cmd.set_defaults(action=_run_import)

    panel_cmd = commands.add_parser(
        "panel-from-files", help="build the main panel from raw files"
    )
    for source in ("--deaths", "--winds"):
        panel_cmd.add_argument(source, required=True, metavar="PATH")
    panel_cmd.set_defaults(action=_run_panel_from_files)

    deliver_cmd = commands.add_parser(
        "deliver", help="merge late records into the stored tables"
    )
    deliver_cmd.add_argument(
        "name", help="what to call the delivery; each name is applied once"
    )
    deliver_cmd.add_argument(
        "--records", required=True, help="folder of its death and wind tables"
    )
    deliver_cmd.set_defaults(action=_run_apply_delivery)

    load_cmd = commands.add_parser(
        "load-temperature", help="add or reload yearly temperature files"
    )
    load_cmd.add_argument("file_years", type=int, nargs="+", metavar="year")
    load_cmd.set_defaults(action=_run_load_temperature)

    rollback_cmd = commands.add_parser(
        "roll-back", help="put back results that the last run replaced"
    )
    rollback_cmd.add_argument(
        "results", nargs="+", help="their folders inside the output folder"
    )
    rollback_cmd.set_defaults(action=_run_rollback)

    recover_cmd = commands.add_parser(
        "recover", help="finish what a killed job had begun to publish"
    )
    recover_cmd.set_defaults(action=_run_recover)

    for command in (run_cmd, panel_cmd, deliver_cmd, load_cmd):
        command.add_argument("--input", required=True, help="folder of input tables")
    for command in (run_cmd, import_cmd, panel_cmd, deliver_cmd):
        command.add_argument(
            "--years", type=year_span, default=STUDY_YEARS, help="as 2006-2022"
        )
    for command in (
        run_cmd,
        import_cmd,
        panel_cmd,
        deliver_cmd,
        load_cmd,
        rollback_cmd,
        recover_cmd,
    ):
        command.add_argument("--output", required=True, help="folder for the results")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser
