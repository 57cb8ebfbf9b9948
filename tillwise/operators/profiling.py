"""Profile the size, ranges, nulls and distributions of typed tables, without cleaning the data."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from tillwise.defaults import AS_OF
from tillwise.functions import money
from tillwise.functions.dates import truncate_to_day
from tillwise.operators.ordered import compute_exact_quantiles


def aggregate_per_column(
    frame: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass, even if the table is empty."""
    metric_structs = [
        struct(lit(name).alias("column_name"), *build_metrics(name)) for name in columns
    ]
    return frame.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def report_per_table(
    tables: Mapping[str, DataFrame], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a report for each table and union the results, labeled by ``table_name``."""
    reports = (
        build_report(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)


def table_shape(frame: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    column_count = lit(len(frame.columns)).alias("column_count")
    return frame.agg(count("*").alias("row_count"), column_count)


def table_volumes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return report_per_table(tables, table_shape)


def count_total_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows across all tables, as a control total."""
    all_rows = reduce(DataFrame.union, (table.select() for table in tables.values()))
    return all_rows.agg(count("*").alias("row_count"))


def preview_table(
    frame: DataFrame, n: int = 3, order_by: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is omitted."""
    return (frame.orderBy(order_by) if order_by else frame).limit(n)


def compute_time_ranges(frame: DataFrame) -> DataFrame:
    """Return the earliest and latest value of each timestamp column."""
    return aggregate_per_column(frame, _get_columns_of_type(frame, "timestamp"), _range)


def summarize_numeric_columns(frame: DataFrame) -> DataFrame:
    """Return the min, max and mean of each decimal column, ignoring nulls."""
    return aggregate_per_column(
        frame,
        _get_columns_of_type(frame, "decimal"),
        lambda name: _amount_stats(col(name)),
    )


def count_nulls(frame: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return aggregate_per_column(frame, frame.columns, lambda name: [_null_count(name)])


def count_invalid_values(frame: DataFrame) -> DataFrame:
    """Count the null and negative values in each decimal column."""
    decimal_columns = _get_columns_of_type(frame, "decimal")
    return aggregate_per_column(
        frame, decimal_columns, lambda name: [_null_count(name), _negative_count(name)]
    )


def count_future_dates(frame: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each timestamp column's null count, range and count of dates after ``as_of``."""

    def build_metrics(name: str) -> list[Column]:
        return [
            _null_count(name),
            *_range(name),
            count_if(truncate_to_day(name) > as_of).alias("future_count"),
        ]

    return aggregate_per_column(
        frame, _get_columns_of_type(frame, "timestamp"), build_metrics
    )


def profile_columns(frame: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, plus statistics for decimal columns."""
    decimal_columns = _get_columns_of_type(frame, "decimal")

    def build_metrics(name: str) -> list[Column]:
        amount = (
            col(name) if name in decimal_columns else lit(None).cast(money.AMOUNT_TYPE)
        )
        negative_count = when(lit(name in decimal_columns), count_if(amount < 0))
        return [
            count("*").alias("row_count"),
            _null_count(name),
            negative_count.alias("negative_count"),
            *_amount_stats(amount),
        ]

    # Unpivot to (position, text) rows so that all columns share one shuffle of distinct values.
    string_values = array(*(col(name).cast("string") for name in frame.columns))
    distinct_counts = (
        frame.select(posexplode(string_values).alias("position", "text"))
        .groupBy("position")
        .agg(count_distinct("text").alias("distinct_count"))
        .select(
            lit(frame.columns)[col("position")].alias("column_name"), "distinct_count"
        )
    )
    return (
        aggregate_per_column(frame, frame.columns, build_metrics)
        .join(distinct_counts, "column_name", "left")
        .fillna(0, ["distinct_count"])
        .select(
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "negative_count",
            "min_amount",
            "max_amount",
            "mean_amount",
        )
    )


def summarize_order_totals(orders: DataFrame) -> DataFrame:
    """Compute summary statistics and exact percentiles of order totals, per channel and overall."""
    group_keys = ["scope", "channel"]
    scoped_totals = orders.selectExpr(
        "stack(2, 'channel', channel, 'all', 'all') AS (scope, channel)", "total"
    )
    stats = scoped_totals.groupBy(*group_keys).agg(
        count("*").alias("order_count"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        money.mean("total").alias("mean_total"),
        stddev_samp("total").alias("stddev_total"),
    )
    quantiles = {"median_total": "0.5", "p95_total": "0.95", "p99_total": "0.99"}
    return stats.join(
        compute_exact_quantiles(scoped_totals, group_keys, "total", quantiles),
        group_keys,
    ).withColumns({name: col(name).cast("double") for name in quantiles})


def find_order_total_outliers(
    orders: DataFrame, iqr_multiplier: str = "1.5"
) -> DataFrame:
    """Find orders whose total is more than ``iqr_multiplier`` IQRs below Q1 or above Q3."""
    quartiles = compute_exact_quantiles(
        orders, [], "total", {"q1": "0.25", "q3": "0.75"}
    ).first()
    q1, q3 = quartiles or (Decimal(0), Decimal(0))
    low = q1 - Decimal(iqr_multiplier) * (q3 - q1)
    high = q3 + Decimal(iqr_multiplier) * (q3 - q1)
    is_low = col("total") < low
    return orders.where(is_low | (col("total") > high)).select(
        col("id").alias("order_id"),
        "total",
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, float(low)).otherwise(float(high)).alias("fence"),
    )


def _get_columns_of_type(frame: DataFrame, type_prefix: str) -> list[str]:
    return [name for name, dtype in frame.dtypes if dtype.startswith(type_prefix)]


def _null_count(name: str) -> Column:
    return (count("*") - count(name)).alias("null_count")


def _negative_count(name: str) -> Column:
    return count_if(col(name) < 0).alias("negative_count")


def _range(name: str) -> list[Column]:
    return [F.min(name).alias("earliest"), F.max(name).alias("latest")]


def _amount_stats(amount: Column) -> list[Column]:
    return [
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        money.mean(amount).alias("mean_amount"),
    ]
