"""Run the warehouse's jobs from a scheduler or a shell. A job that fails exits with a non-zero status."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from voltwarden.catalog import discover_queries
from voltwarden.days import DayRange, yesterday
from voltwarden.plans import from_logs, nightly, retention
from voltwarden.plans.refreshes import SUMMARIES
from voltwarden.reports.daily_report import DAILY_REPORT
from voltwarden.session import build_session
from voltwarden.sources import conversion
from voltwarden.sources.databases import Database, publish
from voltwarden.sources.inputs import RawInputs
from voltwarden.sources.landing import RawLogTables
from voltwarden.sources.raw_layer import ADMIN_REGIONS, RawLayer
from voltwarden.sources.warehouse import Warehouse

Options = argparse.Namespace


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.database)


def _open_inputs(options: Options) -> RawInputs:
    return RawInputs(build_session(), options.inputs)


def _days(options: Options) -> DayRange:
    days = DayRange(options.date, options.through or options.date)
    if days.last > yesterday() + timedelta(days=1):
        raise SystemExit(f"{days.last} has not begun yet.")
    return days


def _run_nightly(options: Options) -> None:
    """Load new data into dimensions, facts, summaries and the daily report, or resume a stopped run."""
    warehouse = nightly.create_tables(_open_warehouse(options))
    nightly.run_nightly(
        warehouse, _open_inputs(options), _days(options), options.stop_after
    )


def _run_nightly_from_logs(options: Options) -> None:
    """Run the nightly load from the warehouse's raw layer: log and envelope directories, and stored snapshots."""
    warehouse = from_logs.create_tables(_open_warehouse(options))
    from_logs.run_from_raw_layer(
        warehouse, RawLayer(warehouse).create(), _days(options)
    )


def _recompute(options: Options) -> None:
    """Rebuild one summary from the stored facts for the given days."""
    summary = SUMMARIES[options.summary]
    warehouse = nightly.create_tables(_open_warehouse(options)).create(summary.table)
    summary.recompute(warehouse, _open_inputs(options), set(_days(options)))


def _attach_logs(options: Options) -> None:
    """Attach log directories to the raw tables, and warn about gaps."""
    RawLogTables(_open_warehouse(options), options.logs).create().load(_days(options))


def _convert_logs(options: Options) -> None:
    """Derive the flat telemetry, risk event and session inputs from the JSON log lines."""
    raw, days = _open_inputs(options), _days(options)
    arrival_filter = f"arrival_time BETWEEN TIMESTAMP'{days.first} 00:00:00Z' AND TIMESTAMP'{days.last} 23:59:59.999999Z'"
    conversion.convert_logs(
        raw["log_lines"].filter(arrival_filter), raw["charge_events"], options.output
    )


def _store_snapshots(options: Options) -> None:
    """Store the snapshots of the twelve master tables, the pile events and the regions in the raw layer."""
    layer = RawLayer(_open_warehouse(options)).create()
    raw = _open_inputs(options)
    layer.store_tables(raw, _days(options))
    layer.warehouse[ADMIN_REGIONS].replace(raw["admin_regions"])


def _archive(options: Options) -> None:
    """Write new telemetry to the hot table, and move expired days to the archive."""
    warehouse = _open_warehouse(options).create(
        retention.HOT_TELEMETRY, retention.COLD_TELEMETRY
    )
    days = _days(options)
    hot_table = warehouse[retention.HOT_TELEMETRY]
    archive_table = warehouse[retention.COLD_TELEMETRY]
    retention.store_telemetry(
        hot_table, _open_inputs(options).arrived(days)["telemetry"]
    )
    retention.archive_old_days(hot_table, archive_table, today=days.last)


def _publish(options: Options) -> None:
    """Publish the stored daily report to a relational database."""
    warehouse = _open_warehouse(options).create(DAILY_REPORT)
    report = warehouse[DAILY_REPORT].published()
    if report.isEmpty():
        raise SystemExit(
            f"{warehouse.root} holds no report yet, so nothing was published."
        )
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    publish(report, Database(warehouse.spark, options.url, properties), options.table)


def _run_query(options: Options) -> None:
    """Run one named query over the raw inputs."""
    result = discover_queries()[options.name](build_session(), options.inputs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(_: Options) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    input_args, warehouse_args, date_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    input_args.add_argument("--inputs", required=True, help="folder of the raw tables")
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_args.add_argument(
        "--database", default="voltwarden", help="its name in Spark's catalog"
    )
    date_args.add_argument(
        "--date",
        type=date.fromisoformat,
        default=yesterday(),
        help="the day (default: yesterday)",
    )
    date_args.add_argument(
        "--through", type=date.fromisoformat, help="the last day, to process a range"
    )

    parser = argparse.ArgumentParser(prog="voltwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[Options], None], *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    nightly_parser = add_command(
        "nightly", _run_nightly, input_args, warehouse_args, date_args
    )
    nightly_parser.add_argument(
        "--stop-after",
        choices=nightly.LAYERS,
        default=nightly.LAYERS[-1],
        help="last layer to load",
    )
    add_command("nightly-from-logs", _run_nightly_from_logs, warehouse_args, date_args)
    add_command(
        "recompute", _recompute, input_args, warehouse_args, date_args
    ).add_argument("summary", choices=SUMMARIES)
    add_command("attach-logs", _attach_logs, warehouse_args, date_args).add_argument(
        "--logs", required=True, help="root of the logs"
    )
    add_command("convert-logs", _convert_logs, input_args, date_args).add_argument(
        "--output", required=True, help="folder to fill"
    )
    add_command(
        "store-snapshots", _store_snapshots, input_args, warehouse_args, date_args
    )
    add_command("archive", _archive, input_args, warehouse_args, date_args)
    publish_parser = add_command("publish", _publish, warehouse_args)
    publish_parser.add_argument("--url", required=True, help="JDBC URL")
    publish_parser.add_argument("--table", default=DAILY_REPORT.name)
    publish_parser.add_argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties, such as the login",
    )
    query_parser = add_command("query", _run_query, input_args)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result (default: show the first rows)",
    )
    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltwarden").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.job(options)
