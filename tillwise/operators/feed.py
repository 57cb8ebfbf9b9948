"""Validation, deduplication and data quality metrics for the order feed.

Each row is a full version of an order and may be invalid, duplicated or out of order. These
transformations support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    make_dt_interval,
    spark_partition_id,
    struct,
)

from tillwise.functions.dates import truncate_to_day

_DELIVERY_COLUMNS = ("feed_id", "received_at")
_OPTIONAL_COLUMNS = ("salesperson_id",)
_NUM_SALT_BUCKETS = 1_000


def get_order_columns(feed: DataFrame) -> list[str]:
    return [name for name in feed.columns if name not in _DELIVERY_COLUMNS]


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows in which every required order column is non-null."""
    return feed.where(_is_complete(feed))


def filter_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the rows with null required columns, listing those columns in ``missing``."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in _get_required_columns(feed)
    )
    return feed.where(~_is_complete(feed)).withColumn(
        "missing", expr(f"concat_ws(', ', {null_checks})")
    )


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``feed_id``.

    Streaming does not deduplicate before the shuffle, so a salted first pass prevents a heavily
    duplicated delivery from skewing a single task.
    """
    salted = feed.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    return (
        salted.dropDuplicates(["feed_id", "_salt"])
        .drop("_salt")
        .dropDuplicates(["feed_id"])
    )


def get_latest_versions(valid_rows: DataFrame) -> DataFrame:
    """Return each order's latest version, with its number of input rows as ``version_count``.

    Ties are broken by the later delivery. This uses an aggregate rather than a window, so an order
    with many versions is reduced before the shuffle and streaming state holds only one version.
    """
    sort_cols = ["updated_at", "feed_id"]
    payload_cols = [
        name for name in get_order_columns(valid_rows) if name not in ("id", *sort_cols)
    ]
    return (
        valid_rows.groupBy("id")
        .agg(
            F.max(struct(*sort_cols, *payload_cols)).alias("best"),
            count("*").alias("version_count"),
        )
        .select("id", "best.*", "version_count")
        .select(*get_order_columns(valid_rows), "feed_id", "version_count")
    )


def hourly_quality(feed: DataFrame) -> DataFrame:
    """Count rows, duplicates and distinct deliveries failing each check, per hour of arrival."""
    checks = {
        "incomplete": ~_is_complete(feed),
        "negative_totals": expr("total < 0"),
        "future_dated": expr("created_at > received_at"),
        "late": expr("received_at > updated_at + INTERVAL 24 HOURS"),
    }
    day_start = truncate_to_day("received_at").cast("timestamp_ntz")
    hour_start = day_start + make_dt_interval(hours=hour("received_at"))
    flagged = feed.select(
        "feed_id",
        hour_start.alias("hour_start"),
        *(check.alias(name) for name, check in checks.items()),
    )
    # A stream allows only one aggregation, so union the raw and deduplicated rows before it.
    raw_rows = flagged.selectExpr("hour_start", "false AS is_distinct")
    distinct_rows = deduplicate_deliveries(flagged).withColumn("is_distinct", lit(True))
    row_count = count_if(~col("is_distinct"))
    distinct_count = count_if("is_distinct")
    return (
        raw_rows.unionByName(distinct_rows, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            row_count.alias("row_count"),
            (row_count - distinct_count).alias("repeated_rows"),
            *(count_if(name).alias(name) for name in checks),
        )
    )


def _get_required_columns(feed: DataFrame) -> list[str]:
    return [name for name in get_order_columns(feed) if name not in _OPTIONAL_COLUMNS]


def _is_complete(feed: DataFrame) -> Column:
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _get_required_columns(feed))
    )
