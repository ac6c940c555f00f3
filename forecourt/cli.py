"""Command-line interface. Run ``python -m forecourt --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt import jobs
from forecourt.plans.enrich.export import ExportJob, ExportOptions
from forecourt.plans.enrich.live_export import LiveExportJob
from forecourt.plans.ingest.harvest import Harvester, read_services
from forecourt.session import build_session
from forecourt.sources.pages import NARROW_PERIOD_TOKENS
from forecourt.sources.tsv import write_tsv
from forecourt.workspace import write_parquet


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt",
        description="Fuel price ingestion, enrichment and analysis on Spark.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit decides",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    harvest = subparsers.add_parser(
        "harvest", help="fetch from the web services into a data folder"
    )
    export = subparsers.add_parser(
        "export", help="write the price, station, brand and combined datasets"
    )
    update = subparsers.add_parser(
        "update",
        help="fetch and export in one go, reusing stored logos and found addresses",
    )
    for command in (harvest, export):
        command.add_argument("data_dir")
    for command in (harvest, update):
        command.add_argument(
            "--services",
            required=True,
            help="JSON file with the services' addresses and credentials",
        )
        command.add_argument(
            "--pages",
            nargs="+",
            required=True,
            help="portal pages that link to price files",
        )
        command.add_argument(
            "--areas",
            nargs="+",
            default=[""],
            help="areas to ask the station service for; by default all at once",
        )
    for command in (harvest, export, update):
        command.add_argument(
            "--no-geocode",
            dest="geocode",
            action="store_false",
            help="make no address lookups",
        )
        command.add_argument(
            "--tokens",
            nargs="+",
            default=NARROW_PERIOD_TOKENS,
            help="load links that contain one of these",
        )
    defaults = ExportOptions()
    for command in (export, update):
        command.add_argument("output_dir")
        command.add_argument(
            "--combine",
            action="store_true",
            help="also write prices joined to their stations",
        )
        command.add_argument(
            "--compatibility",
            action="store_true",
            help="reproduce legacy exports with their faults",
        )
        command.add_argument(
            "--logo-files",
            action="store_true",
            help="also write the logos as image files",
        )
        command.add_argument(
            "--resume",
            action="store_true",
            help="keep the datasets that the last run completed",
        )
        command.add_argument("--prices-name", default=defaults.prices_name)
        command.add_argument("--stations-name", default=defaults.stations_name)
        command.add_argument("--brands-name", default=defaults.brands_name)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs.__all__, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "output_dir",
        nargs="?",
        help="where to write the result and the job's tables; without it, rows are shown",
    )
    run.add_argument("--format", choices=["parquet", "tsv"], default="parquet")

    subparsers.add_parser("list", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name in jobs.__all__:
            print(f"{name:28}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark_conf = dict(entry.split("=", 1) for entry in arguments.conf)
    spark = SparkSession.getActiveSession() or build_session(
        arguments.master, spark_conf
    )
    {
        "harvest": _run_harvest,
        "export": _run_export,
        "update": _run_update,
        "run": _run_job,
    }[arguments.command](spark, arguments)


def _run_harvest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    harvester = Harvester(
        spark, read_services(spark, arguments.services), arguments.data_dir
    )
    _show_request_summary(
        harvester.run(
            *_create_page_and_area_dfs(spark, arguments),
            arguments.tokens,
            arguments.geocode,
        )
    )


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for name in ExportJob(
        spark,
        arguments.data_dir,
        arguments.output_dir,
        _build_export_options(arguments),
        arguments.resume,
    ).run():
        print(f"{arguments.output_dir}/{name}")


def _run_update(spark: SparkSession, arguments: argparse.Namespace) -> None:
    services = read_services(spark, arguments.services)
    export_job = LiveExportJob(
        spark,
        services,
        arguments.output_dir,
        _build_export_options(arguments),
        arguments.resume,
    )
    for name in export_job.fetch_and_run(*_create_page_and_area_dfs(spark, arguments)):
        print(f"{arguments.output_dir}/{name}")
    _show_request_summary(export_job.harvest.outcomes())


def _create_page_and_area_dfs(
    spark: SparkSession, arguments: argparse.Namespace
) -> list[DataFrame]:
    return [
        spark.createDataFrame(values, "string")
        for values in (arguments.pages, arguments.areas)
    ]


def _build_export_options(arguments: argparse.Namespace) -> ExportOptions:
    option_names = (
        "combine",
        "geocode",
        "compatibility",
        "logo_files",
        "prices_name",
        "stations_name",
        "brands_name",
    )
    return ExportOptions(
        link_tokens=tuple(arguments.tokens),
        **{name: getattr(arguments, name) for name in option_names},
    )


def _show_request_summary(outcomes_df: DataFrame) -> None:
    outcomes_df.groupBy("service", "succeeded").count().orderBy(
        "service", "succeeded"
    ).show()


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = getattr(jobs, arguments.job)
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark,
        arguments.data_dir,
        **({"output_dir": arguments.output_dir} if accepts_output_dir else {}),
    )
    if arguments.output_dir is None:
        result_df.show(truncate=40)
    else:
        write = write_tsv if arguments.format == "tsv" else write_parquet
        write(result_df, f"{arguments.output_dir}/result")
