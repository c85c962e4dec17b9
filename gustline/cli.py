"""Command-line entry point for the full job, individual tasks, merges, streams and reports."""

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

import gustline
from gustline.analytics import queries as analytics
from gustline.anomalies import queries as anomalies
from gustline.learning import queries as learning
from gustline.plans import queries as plans
from gustline.plans.bronze import ingest, publish_compacted
from gustline.plans.daily_refresh import refresh_daily_power
from gustline.plans.gold import publish_gold
from gustline.plans.incremental import merge_load
from gustline.plans.job import run_job
from gustline.plans.silver import publish_silver, read_silver
from gustline.quality import queries as quality
from gustline.session import build_session
from gustline.settings import Settings
from gustline.sources.fleet import Fleet
from gustline.sources.warehouse import Warehouse
from gustline.streaming.anomalies import maintain_anomalies, raise_early_alerts
from gustline.streaming.cleaning import upsert_latest_readings, route_rows
from gustline.streaming.monitoring import (
    maintain_power_summary,
    maintain_turbine_status,
)
from gustline.streaming.runner import StreamRunner, read_parquet_stream
from gustline.streaming.sessions import maintain_reporting_sessions


def dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions with a `(spark, data_dir)` signature, keyed by name."""
    return {
        name: function
        for module in (plans, quality, analytics, anomalies, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in dataset_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    settings = Settings(**_dataclass_kwargs(args, Settings))
    spark = build_session(f"gustline {args.command}")
    if args.command == "query":
        _show_or_save(dataset_queries()[args.name](spark, args.data), args.output)
    else:
        run_command = _run_stream if args.command == "stream" else _run_batch
        warehouse = Warehouse(spark, **_dataclass_kwargs(args, Warehouse))
        warehouse.create_schemas()
        run_command(args, warehouse, settings)


def _run_batch(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    spark = warehouse.spark
    match args.command:
        case "run":
            paths = (args.landing, args.checkpoint)
            fleet = _get_fleet(spark, args)
            run_job(warehouse, *paths, fleet, settings, incremental=args.incremental)
        case "ingest":
            ingest(warehouse, args.landing, args.checkpoint, settings)
        case "clean":
            publish_silver(
                warehouse, warehouse.raw.read(), _get_fleet(spark, args), settings
            )
        case "report":
            publish_gold(warehouse, *read_silver(warehouse), settings)
        case "compact":
            publish_compacted(warehouse, warehouse.raw.read())
        case "merge":
            raw_df = spark.read.parquet(args.rows)
            fleet = _get_fleet(spark, args)
            changes_df = merge_load(
                warehouse, raw_df, fleet, args.load_id, settings, report=True
            )
            changes_df.groupBy("change_type").count().show()
        case "refresh":
            refresh_daily_power(
                warehouse, spark.read.parquet(args.rows), args.load_no, settings
            )


def _run_stream(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    spark = warehouse.spark
    stream_df = read_parquet_stream(spark, args.rows, args.files_per_batch)
    runner = StreamRunner(args.checkpoint, args.interval)
    match args.name:
        case "validate":
            route_rows(warehouse, stream_df, _get_fleet(spark, args), runner, settings)
        case "latest":
            upsert_latest_readings(
                warehouse, stream_df, _get_fleet(spark, args), runner, settings
            )
        case "anomalies":
            maintain_anomalies(
                warehouse, stream_df, _get_fleet(spark, args), runner, settings
            )
        case "alerts":
            raise_early_alerts(
                warehouse, stream_df, _get_fleet(spark, args), runner, settings
            )
        case "summary":
            maintain_power_summary(warehouse, stream_df, runner, settings)
        case "sessions":
            maintain_reporting_sessions(warehouse, stream_df, runner)
        case "status":
            maintain_turbine_status(
                warehouse, stream_df, _get_fleet(spark, args), runner
            )


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _dataclass_kwargs(args: argparse.Namespace, dataclass_type: type) -> dict:
    """Return the non-None CLI arguments that match the dataclass's fields."""
    values = {
        field.name: getattr(args, field.name, None) for field in fields(dataclass_type)
    }
    return {name: value for name, value in values.items() if value is not None}


def _get_fleet(spark: SparkSession, args: argparse.Namespace) -> Fleet:
    if args.register:
        return Fleet(spark.read.parquet(args.register))
    return Fleet.numbered(spark, args.turbines)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = _build_parent_parsers()
    parser = argparse.ArgumentParser(prog="gustline", description=gustline.__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(subparsers, name: str, option_groups: str, help_text: str) -> None:
        parents = [
            parent_parsers[group] for group in ("tables", *option_groups.split())
        ]
        subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )

    add(
        commands,
        "run",
        "landing fleet rules window sigma mode",
        "ingest, clean and report",
    )
    add(commands, "ingest", "landing", "load new and changed files into the raw table")
    add(commands, "clean", "fleet rules", "rebuild measurements, rejects and gaps")
    add(commands, "report", "window sigma", "rebuild the summary and the anomaly flags")
    add(commands, "compact", "", "write a copy of the raw table without repeated lines")
    add(
        commands,
        "merge",
        "merge fleet rules window sigma",
        "merge raw rows through all layers",
    )
    add(
        commands,
        "refresh",
        "refresh sigma",
        "add typed readings to the daily power table",
    )

    stream_parser = commands.add_parser(
        "stream", help="keep a table current from a growing folder"
    )
    streams = stream_parser.add_subparsers(dest="name", required=True)
    add(
        streams,
        "validate",
        "stream fleet rules",
        "raw rows to accepted rows and a quarantine",
    )
    add(
        streams,
        "latest",
        "stream fleet rules",
        "raw rows to the latest copy of each hour",
    )
    add(
        streams,
        "anomalies",
        "stream fleet rules window sigma",
        "raw rows to anomaly flags",
    )
    add(
        streams,
        "alerts",
        "stream fleet rules window sigma",
        "raw rows to flags and alerts",
    )
    add(streams, "summary", "stream window", "typed readings to window statistics")
    add(
        streams, "sessions", "stream", "typed readings to stretches of steady reporting"
    )
    add(streams, "status", "stream fleet", "typed readings to a status board")

    commands.add_parser("list", help="list the queries")
    query_parser = commands.add_parser(
        "query", help="run one query over a dataset folder"
    )
    query_parser.add_argument("name", choices=dataset_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder for the result; default: show rows"
    )
    return parser


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Build a parent parser for each option group that subcommands can share."""
    parsers = defaultdict(lambda: argparse.ArgumentParser(add_help=False))

    add = parsers["tables"].add_argument
    add("--warehouse", dest="root", required=True, help="folder of the tables")
    add("--catalog", help="catalog of the layer schemas")
    for layer in ("bronze", "silver", "gold"):
        add(f"--{layer}-schema", dest=layer, help=f"default: {layer}")
    add("--run-id", help="stamped on written rows; default: random")

    add = parsers["landing"].add_argument
    add("--landing", required=True, help="folder tree of landed CSV files")
    add("--checkpoint", required=True, help="folder for the ingest's progress")
    add("--files-per-load", type=int, help="most files committed in one step")

    add = parsers["fleet"].add_mutually_exclusive_group(required=True).add_argument
    add("--register", help="Parquet table with one row per turbine_id")
    add("--turbines", type=int, help="the fleet is the ids from 1 to this number")

    add = parsers["rules"].add_argument
    add("--turbines-per-file", type=int, help="default: 5")
    add(
        "--waive",
        dest="waived_rules",
        action="append",
        metavar="CODE",
        help="skip a rule",
    )

    parsers["window"].add_argument("--window-hours", type=int, help="default: 24")
    parsers["sigma"].add_argument("--sigma", type=float, help="default: 2")
    parsers["mode"].add_argument(
        "--incremental", action="store_true", help="clean new rows only"
    )

    add = parsers["merge"].add_argument
    add("--rows", required=True, help="Parquet table of the load's raw rows")
    add("--load-id", required=True, help="a name for the load; it is merged only once")

    add = parsers["refresh"].add_argument
    add("--rows", required=True, help="Parquet table of the load's typed readings")
    add("--load-no", type=int, required=True, help="higher for each new load")

    add = parsers["stream"].add_argument
    add("--rows", required=True, help="folder to which Parquet files are added")
    add("--checkpoint", required=True, help="folder for the stream's progress")
    add("--interval", help="such as '5 minutes'; default: stop when all rows are read")
    add("--files-per-batch", type=int, help="default: all new files")
    return dict(parsers)
