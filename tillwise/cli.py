"""Command-line interface with subcommands for CSV ingestion and for each registered job."""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.ingest import datasets, ddl, raw
from tillwise.ingest.definitions import ORDERS_FILE
from tillwise.ingest.insights import exports_to_insights
from tillwise.ingest.loader import LoadRejected
from tillwise.operators.demand import ShortHistoryError
from tillwise.operators.recommend import UnknownProductError
from tillwise.plans.registry import discover_jobs
from tillwise.session import build_session
from tillwise.sources.csv_folders import ExportFolders
from tillwise.sources.views import UnknownTableError, run_sql
from tillwise.sources.warehouse import Warehouse


def check(spark: SparkSession, input_dirs: Sequence[str]) -> DataFrame:
    """Run data quality checks on the orders file in each folder."""
    exports = _make_export_folders(spark, input_dirs)
    return raw.profile_orders_quality(exports, exports.files_named(ORDERS_FILE))


def load(spark: SparkSession, input_dir: str, target: str) -> DataFrame:
    """Atomically load a folder of CSV files into the warehouse ``target``."""
    exports = _make_export_folders(spark, [input_dir])
    return _require_accepted(
        datasets.load_exports(exports, {1: Warehouse(spark, target)})
    )


def reload(spark: SparkSession, input_dirs: Sequence[str], target: str) -> DataFrame:
    """Apply all exports to ``target``, oldest first, using the first export's schema."""
    exports = _make_export_folders(spark, input_dirs)
    return _require_accepted(datasets.reload_exports(exports, Warehouse(spark, target)))


def refresh(spark: SparkSession, input_dir: str, target: str) -> DataFrame:
    """Reload a folder into ``target`` after its files change, using the first run's schema."""
    return datasets.refresh_folder(spark, input_dir, target)


def insights(
    spark: SparkSession, input_dirs: Sequence[str], target: str, name: str | None = None
) -> DataFrame:
    """Load the exports, oldest first, and publish the insights for the board."""
    return exports_to_insights(
        _make_export_folders(spark, input_dirs), Warehouse(spark, target), name
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return exit code 1 if the input is rejected."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    output_path = options.pop("save")
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(options.pop("log_level"))
    try:
        result_df = command(spark, **options)
    except (
        LoadRejected,
        ShortHistoryError,
        UnknownProductError,
        UnknownTableError,
    ) as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = result_df.sparkSession.read.parquet(output_path)
    result_df.show(num_rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    builtin_commands = {
        command.__name__: command
        for command in (check, load, reload, refresh, insights)
    }
    for name, command in {
        "schema": ddl.generate_schema,
        **builtin_commands,
        "sql": run_sql,
        **discover_jobs(),
    }.items():
        description = inspect.getdoc(command).replace("``", "")
        summary = description.partition("\n")[0]
        _add_parameters(
            subparsers.add_parser(name, help=summary, description=description), command
        )
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    """Add the command's required parameters as positional arguments and the rest as options."""
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        arg_kwargs = {"type": date.fromisoformat if arg_type is date else arg_type}
        if arg_type is bool:
            arg_kwargs = {"action": argparse.BooleanOptionalAction}
        if typing.get_origin(parameter.annotation) is Sequence:
            arg_kwargs["nargs"] = "+"
        if name == "must_load":
            parser.set_defaults(must_load=True)
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **arg_kwargs)
        else:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(option, default=parameter.default, **arg_kwargs)
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="NEW_DIR", help="also write the result as plain Parquet"
    )
    parser.add_argument("--log-level", default="ERROR", help="of Spark's own messages")
    parser.set_defaults(command=command)


def _make_export_folders(
    spark: SparkSession, input_dirs: Sequence[str]
) -> ExportFolders:
    return ExportFolders(spark, dict(enumerate(input_dirs, 1)))


def _require_accepted(report_df: DataFrame) -> DataFrame:
    """Return the load report, or raise ``LoadRejected`` if its latest export was rejected."""
    latest_row = report_df.orderBy("export_no", ascending=False).first()
    if latest_row and latest_row["problems"]:
        raise LoadRejected(latest_row["problems"])
    return report_df
