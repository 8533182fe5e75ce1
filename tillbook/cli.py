"""Command-line interface for running warehouse jobs manually or from a scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import all_queries
from tillbook.functions.times import utc_now
from tillbook.ingest.loader import RawLoader, read_loaded_deliveries
from tillbook.mart.fact_loads import rebuild_fact
from tillbook.mart.refresh import TASKS, rebuild_calendar, refresh
from tillbook.mart.repair import repair_keys
from tillbook.mart.withdrawal import roll_back_run
from tillbook.model import ENTITIES, ORDER_ITEMS, ORDERS
from tillbook.reports.publishing import REPORTS, publish_reports
from tillbook.reports.sales import sales_by
from tillbook.sources.deliveries import Deliveries, read_deliveries
from tillbook.sources.folder import Folder
from tillbook.sources.formats import CsvFormat, JsonLinesFormat
from tillbook.warehouse import Warehouse

ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
MAX_DISPLAY_ROWS = 100
EXIT_TESTS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    return options.command(options) or 0


def _load(options: Namespace) -> None:
    """Append landed files to a raw table, skipping files that are already loaded."""
    format_options = {
        "skip_header": options.header,
        "line_ending": "\r\n" if options.crlf else "\n",
    }
    if options.json:
        line_format = JsonLinesFormat(**format_options)
    else:
        line_format = CsvFormat(
            separator=options.separator, quoted=options.quoted, **format_options
        )
    loader = RawLoader(
        _open_warehouse(options), ENTITIES_BY_NAME[options.entity], line_format
    )
    _write_or_show(
        loader.load(
            Folder(_get_spark(), options.folder), options.files, options.run_time
        ),
        options.output,
    )


def _refresh(options: Namespace) -> int:
    """Stage, capture history, rebuild the dimensions, load the fact table and run the data tests."""
    raw = _get_deliveries(options)
    warehouse = _open_warehouse(options)
    tasks = options.task or TASKS
    report_df = refresh(
        raw,
        warehouse,
        options.run_time,
        tasks,
        options.lookback_days,
        options.extend_staging,
    )
    if report_df is None:
        return 0
    failed_tests_df = report_df.filter("NOT passed").select(
        "table_name", "column_name", "rule", "failures"
    )
    _write_or_show(failed_tests_df)
    return EXIT_TESTS_FAILED if options.strict and not failed_tests_df.isEmpty() else 0


def _rebuild_fact(options: Namespace) -> None:
    """Fully rebuild the fact table from staging, picking up late-arriving order lines."""
    warehouse = _open_warehouse(options)
    items_df = warehouse.staging(ORDER_ITEMS).read()
    orders_df = warehouse.staging(ORDERS).read()
    fact_df = rebuild_fact(
        warehouse, items_df, orders_df, warehouse.read_dimensions(), options.run_time
    )
    print(f"The fact has {fact_df.count()} rows.")


def _repair_keys(options: Namespace) -> None:
    """Repair fact rows whose customer or catalogue dimension records arrived late."""
    warehouse = _open_warehouse(options)
    print(
        f"Repaired {repair_keys(warehouse.fact, warehouse.read_dimensions()).count()} rows."
    )


def _calendar(options: Namespace) -> None:
    """Rebuild dim_dates from the staged orders."""
    rebuild_calendar(_open_warehouse(options))


def _compact(options: Namespace) -> None:
    """Compact monthly fact partitions that are fragmented or contain superseded rows after merges."""
    print(f"Compacted {len(_open_warehouse(options).fact.compact())} months.")


def _withdraw(options: Namespace) -> None:
    """Roll back a faulty run's master data extracts from the history, dimension and fact tables."""
    corrected_df = roll_back_run(
        _get_deliveries(options), _open_warehouse(options), options.faulty_run
    )
    print(f"Corrected {corrected_df.count()} fact rows.")


def _sql(options: Namespace) -> None:
    """Run a Spark SQL query that references warehouse tables by name."""
    _write_or_show(_open_warehouse(options).sql(options.text), options.output)


def _publish(options: Namespace) -> None:
    """Publish the standard reports from the warehouse tables and show their control totals."""
    _write_or_show(
        publish_reports(
            _get_spark(), options.warehouse, options.folder, options.report or REPORTS
        )
    )


def _sales_by(options: Namespace) -> None:
    """Aggregate sales by the given fact table columns."""
    _write_or_show(
        sales_by(_open_warehouse(options).fact.read(), *options.columns), options.output
    )


def _superseded(options: Namespace) -> None:
    """List data folders no longer referenced by any table, for a retention job to remove."""
    for path in _open_warehouse(options).superseded_paths():
        print(path)


def _query(options: Namespace) -> None:
    """Run a predefined query over a data folder."""
    _write_or_show(
        all_queries()[options.name](_get_spark(), options.data_dir), options.output
    )


def _list_queries(_options: Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook",
        description="Historically accurate retail reporting on PySpark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_args, run_time_args, output_args, source_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    run_time_args.add_argument(
        "--run-time",
        type=zoneless_time,
        default=utc_now(),
        help="the run's time, without zone (default: now, in UTC)",
    )
    output_args.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    source_args.add_argument(
        "--data-dir",
        help="read delivered Parquet tables here instead of the warehouse's raw layer",
    )

    load_parser = add_command("load", _load, warehouse_args, run_time_args, output_args)
    load_parser.add_argument("entity", choices=ENTITIES_BY_NAME)
    load_parser.add_argument("folder", help="the landing folder")
    load_parser.add_argument("files", nargs="+", help="names of files in that folder")
    load_parser.add_argument(
        "--header", action="store_true", help="skip the first line of each file"
    )
    load_parser.add_argument(
        "--json", action="store_true", help="read JSON lines instead of CSV"
    )
    load_parser.add_argument(
        "--quoted", action="store_true", help="honour double quotes around CSV fields"
    )
    load_parser.add_argument(
        "--separator", default=",", help="the character between CSV fields"
    )
    load_parser.add_argument("--crlf", action="store_true", help="lines end in CR LF")

    refresh_parser = add_command(
        "refresh", _refresh, warehouse_args, run_time_args, source_args
    )
    refresh_parser.add_argument(
        "--task",
        action="append",
        choices=TASKS,
        help="run only this task; may be repeated",
    )
    refresh_parser.add_argument(
        "--lookback-days",
        type=int,
        help="also reprocess this many days before the high-water mark",
    )
    refresh_parser.add_argument(
        "--extend-staging",
        action="store_true",
        help="stage only the new orders and lines",
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with status {EXIT_TESTS_FAILED} if a data test fails",
    )

    add_command("rebuild-fact", _rebuild_fact, warehouse_args, run_time_args)
    add_command("repair-keys", _repair_keys, warehouse_args)
    add_command("calendar", _calendar, warehouse_args)
    add_command("compact", _compact, warehouse_args)
    add_command("withdraw", _withdraw, warehouse_args, source_args).add_argument(
        "faulty_run", type=zoneless_time
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("text")

    publish_parser = add_command("publish", _publish, warehouse_args)
    publish_parser.add_argument("folder", help="where the reports are kept")
    publish_parser.add_argument(
        "--report",
        action="append",
        choices=REPORTS,
        help="only this report; may be repeated",
    )

    add_command("sales-by", _sales_by, warehouse_args, output_args).add_argument(
        "columns", nargs="+"
    )
    add_command("superseded", _superseded, warehouse_args)

    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see list-queries"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder of source tables"
    )
    add_command("list-queries", _list_queries)
    return parser


def zoneless_time(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 date or timestamp."""
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        raise ValueError(text)
    return parsed


def _get_spark() -> SparkSession:
    return SparkSession.builder.appName("tillbook").getOrCreate()


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse.at(_get_spark(), options.warehouse)


def _get_deliveries(options: Namespace) -> Deliveries:
    return (
        read_deliveries(_get_spark(), options.data_dir)
        if options.data_dir
        else read_loaded_deliveries(_open_warehouse(options))
    )


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
