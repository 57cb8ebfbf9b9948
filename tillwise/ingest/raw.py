"""Explore and profile raw exports before loading them."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, transform

from tillwise.concurrency import map_concurrently
from tillwise.defaults import AS_OF
from tillwise.functions import money
from tillwise.functions.dates import truncate_to_day
from tillwise.ingest.conversion import cast_records
from tillwise.ingest.definitions import ORDERS
from tillwise.sources.exports import ExportFile, Exports


def read_raw_table(exports: Exports, file: ExportFile) -> DataFrame:
    """Read a file as a DataFrame of unmodified strings with normalized column names."""
    names = _deduplicate_names(file.column_names)
    column_exprs = (
        f"fields[{position}] AS `{name}`" for position, name in enumerate(names)
    )
    return exports.headed_records([file]).selectExpr(*column_exprs)


def register_raw_views(exports: Exports) -> list[str]:
    """Register each file as the temp view ``export_<number>_<table>``, and return the view names.

    Duplicate view or column names get the suffixes ``__2``, ``__3`` and so on.
    """
    names = (f"export_{file.export_no}_{file.table_name}" for file in exports.files)
    views = dict(zip(exports.files, _deduplicate_names(names)))

    def register_view(file: ExportFile) -> None:
        read_raw_table(exports, file).createOrReplaceTempView(f"`{views[file]}`")

    map_concurrently(exports.spark, register_view, views)
    return list(views.values())


def read_raw_records(exports: Exports, files: Sequence[ExportFile]) -> DataFrame:
    """Read each record as exactly one cell per header column; missing cells become empty strings."""
    cells = transform("fields", lambda field: coalesce(field, lit("")))
    return (
        exports.headed_records(files)
        .join(exports.listing(files), "file_id")
        .select("export_no", "file_name", cells.alias("cells"))
    )


def profile_orders_quality(
    exports: Exports, files: Sequence[ExportFile], as_of: date = AS_OF
) -> DataFrame:
    """Profile each raw orders file: size, date range, totals, nulls, negatives and future dates."""
    orders = cast_records(
        exports.records(dict.fromkeys(files, len(ORDERS.columns))), ORDERS, "file_id"
    )
    summary_stats = {
        "min_created_at": F.min("created_at"),
        "max_created_at": F.max("created_at"),
        "min_total": F.min("total"),
        "max_total": F.max("total"),
        "mean_total": money.mean("total"),
    }
    issue_counts = {
        "null_totals": count_if(isnull("total")),
        "negative_totals": count_if(col("total") < 0),
        "null_created_at": count_if(isnull("created_at")),
        "future_orders": count_if(truncate_to_day("created_at") > as_of),
    }
    metrics = {"row_count": count("*")} | summary_stats | issue_counts
    metrics_df = orders.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return (
        exports.listing(files)
        .join(metrics_df, "file_id", "left")
        .select("export_no", "row_count", "column_count", *summary_stats, *issue_counts)
        .fillna(0, ["row_count", *issue_counts])
    )


def _deduplicate_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicates with ``__<n>``, which is safe because normalized names never contain ``__``."""
    counts, unique_names = Counter(), []
    for name in names:
        counts[name] += 1
        unique_names.append(name if counts[name] == 1 else f"{name}__{counts[name]}")
    return unique_names
