"""Sales by day and weekday on a gap-free calendar, so that days without sales are included."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
)

from tillwise.defaults import STORE_CHANNEL
from tillwise.functions import money
from tillwise.functions.dates import (
    truncate_to_day,
    truncate_to_month,
    weekday_name,
    weekday_no,
)


def build_calendar_dimension(
    events: DataFrame,
    timestamp_col: str = "placed_at",
    keys: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build one row per day from ``start`` to ``end``, by default the first and last event dates.

    If ``keys`` is given, a separate calendar is built for each group.
    """
    bounds = events.groupBy(*keys).agg(
        coalesce(lit(start), F.min(timestamp_col).cast("date")).alias("first_day"),
        coalesce(lit(end), F.max(timestamp_col).cast("date")).alias("last_day"),
    )
    days = bounds.where("first_day <= last_day").select(
        *keys, explode(sequence("first_day", "last_day")).alias("calendar_date")
    )
    return days.withColumns(
        {
            "weekday_no": weekday_no("calendar_date"),
            "weekday_name": weekday_name("calendar_date"),
            "month_start": truncate_to_month("calendar_date"),
        }
    )


def daily_sales(
    orders: DataFrame, channel: str = STORE_CHANNEL, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate one channel's order count and revenue by day, omitting days without orders."""
    return (
        orders.where(col("channel") == channel)
        .groupBy(*keys, truncate_to_day("placed_at").alias("sale_date"))
        .agg(count("*").alias("order_count"), money.total("total").alias("revenue"))
    )


def fill_daily_sales(
    calendar: DataFrame, daily_totals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join daily sales onto the calendar, filling days without sales with zeros."""
    days = calendar.select(*keys, col("calendar_date").alias("sale_date"))
    return days.join(daily_totals, [*keys, "sale_date"], "left").withColumns(
        {
            "order_count": coalesce("order_count", lit(0)),
            "revenue": money.coalesce_zero("revenue"),
        }
    )


def compute_weekday_average_sales(
    filled_sales: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute mean daily revenue per weekday, including days without sales; rank 1 is the lowest."""
    weekday_totals = filled_sales.groupBy(
        *keys,
        weekday_no("sale_date").alias("weekday_no"),
        weekday_name("sale_date").alias("weekday_name"),
    ).agg(
        count("*").alias("calendar_days"),
        count_if(col("order_count") > 0).alias("selling_days"),
        money.total("revenue").alias("revenue"),
    )
    return _rank_means(weekday_totals, keys, "calendar_days", "mean_revenue", "rank_no")


def compute_weekday_bias(
    filled_sales: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare weekday means and ranks over all calendar days with those over selling days only."""
    averages = compute_weekday_average_sales(filled_sales, keys)
    return _rank_means(
        averages, keys, "selling_days", "biased_mean", "biased_rank"
    ).select(
        *keys,
        "weekday_no",
        "weekday_name",
        "calendar_days",
        "selling_days",
        "revenue",
        "mean_revenue",
        "biased_mean",
        "rank_no",
        "biased_rank",
    )


def build_weekday_report(orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Run :func:`compute_weekday_bias` for one channel over the date range of all channels."""
    filled_sales = fill_daily_sales(
        build_calendar_dimension(orders), daily_sales(orders, channel)
    )
    return compute_weekday_bias(filled_sales)


def _rank_means(
    weekday_totals: DataFrame,
    keys: Sequence[str],
    days_col: str,
    mean_col: str,
    rank_col: str,
) -> DataFrame:
    # Rank on the decimal quotient so that equal means tie. A partition has at most seven rows.
    rank_window = Window.partitionBy(*keys).orderBy(
        try_divide("revenue", days_col).asc_nulls_last(), "weekday_no"
    )
    return weekday_totals.withColumns(
        {
            mean_col: money.safe_divide(col("revenue"), col(days_col)),
            rank_col: row_number().over(rank_window),
        }
    )
