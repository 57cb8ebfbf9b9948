"""Reporting tables for the dashboard and the board report."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    row_number,
    year,
)

from tillwise.defaults import TEST_MONTHS
from tillwise.functions import money
from tillwise.functions.dates import add_months
from tillwise.operators import customers, demand, recommend, weekdays
from tillwise.operators.interactions import summarize_purchases
from tillwise.operators.sales import sales_lines
from tillwise.session import get_partition_count
from tillwise.sources.scratch import materialize

# Target number of sales lines per cube task. A customer or order with more than HOT_SHARE of all
# lines is treated as a hot key and distributed across tasks.
LINES_PER_TASK = 200_000
HOT_SHARE = 0.001


@dataclass(frozen=True)
class HeadlineAnalyses:
    """The results of the four headline analyses and their shared ``purchases`` input."""

    purchases: DataFrame
    loyal: DataFrame
    weekdays: DataFrame
    forecast: DataFrame
    similar: DataFrame


def run_headline_analyses(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    name: str | None = None,
) -> HeadlineAnalyses:
    """Run the loyalty, weekday, forecast and product similarity analyses.

    The forecast and similarity analyses cover the product ``name``, by default the best seller.
    """
    recommend.require_known_product(products, name)
    purchases = materialize(
        summarize_purchases(sales_lines(orders, items, variants, products))
    )
    target = recommend.resolve_target(purchases, products, name)
    target_lines = sales_lines(
        orders, items, variants, products, target and target.name
    )
    series = demand.monthly_demand(
        target_lines, ["product_name"], add_months(max(TEST_MONTHS), 1)
    )
    return HeadlineAnalyses(
        purchases=purchases,
        loyal=customers.loyal_customers(customers.customer_metrics(orders, purchases)),
        weekdays=weekdays.build_weekday_report(orders),
        forecast=demand.build_forecast_report(series, ["product_name"]),
        similar=recommend.recommend_for(target, purchases, products),
    )


def build_chart_series(analyses: HeadlineAnalyses) -> DataFrame:
    """Build the data points of the four charts, highlighting the worst weekday and best match."""

    def select_points(
        df: DataFrame, chart: str, series: str, label: str, highlight: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{chart}' AS chart",
            f"'{series}' AS series",
            "rank_no AS point_no",
            f"string({label}) AS label",
            f"double({series}) AS amount",
            f"{highlight} AS highlight",
        )

    month_index = row_number().over(
        Window.partitionBy("product_name").orderBy("sale_month")
    )
    forecast = analyses.forecast.withColumn("point_no", month_index).selectExpr(
        "'forecast' AS chart",
        "stack(2, 'forecast', forecast, 'actual', double(actual)) AS (series, amount)",
        "point_no",
        "left(string(sale_month), 7) AS label",
        "false AS highlight",
    )
    charts = [
        select_points(analyses.loyal, "loyal", "ticket", "customer_id", "false"),
        select_points(
            analyses.weekdays, "weekday", "mean_revenue", "weekday_name", "rank_no = 1"
        ),
        select_points(
            analyses.similar, "similar", "similarity", "product_name", "rank_no = 1"
        ),
        forecast,
    ]
    return reduce(DataFrame.unionByName, charts)


def summarize_board_findings(
    analyses: HeadlineAnalyses, categories: DataFrame
) -> DataFrame:
    """Summarize the analyses as (finding, rank_no, subject, amount) rows."""

    def select_finding(
        df: DataFrame, name: str, rank: str, subject: str, amount: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS finding",
            f"{rank} AS rank_no",
            f"string({subject}) AS subject",
            f"double({amount}) AS amount",
        )

    top_category = customers.top_category(
        analyses.loyal, analyses.purchases, categories
    )
    worst_day = analyses.weekdays.where("rank_no = 1")
    accuracy = analyses.forecast.where(col("sale_month") == TEST_MONTHS[0])
    findings = [
        select_finding(
            analyses.loyal, "loyal_customer", "rank_no", "customer_id", "ticket"
        ),
        select_finding(top_category, "top_category", "1", "category_name", "units"),
        select_finding(
            worst_day, "worst_weekday", "rank_no", "weekday_name", "mean_revenue"
        ),
        select_finding(accuracy, "forecast_mae", "1", "product_name", "mae"),
        select_finding(
            analyses.similar, "similar_product", "rank_no", "product_name", "similarity"
        ),
    ]
    return reduce(DataFrame.union, findings)


def build_dashboard_tables(
    analyses: HeadlineAnalyses, kpis: DataFrame, volumes: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables for the five dashboard pages, keyed by SQL table name."""
    return {
        "kpis": kpis,
        "table_volumes": volumes,
        "loyal_customers": analyses.loyal,
        "weekday_sales": analyses.weekdays,
        "demand_forecast": analyses.forecast,
        "recommendations": analyses.similar,
    }


def list_dashboard_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the output of :func:`build_dashboard_tables` by page, measure and row number."""

    def unpivot(
        df: DataFrame, page: str, row_no: str, label: str, *measures: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{measure}', double({measure})" for measure in measures
        )
        return df.selectExpr(
            f"'{page}' AS page",
            f"{row_no} AS row_no",
            f"string({label}) AS label",
            f"stack({len(measures)}, {stack_args}) AS (measure, amount)",
        )

    def add_rank(table: str, order_by: str) -> DataFrame:
        return tables[table].withColumn(
            "rank_no", row_number().over(Window.orderBy(order_by))
        )

    kpis = tables["kpis"]
    volumes = add_rank("table_volumes", "table_name")
    forecast = add_rank("demand_forecast", "sale_month")
    month_label = "left(string(sale_month), 7)"
    loyalty_measures = "revenue", "frequency", "ticket", "category_count"
    pages = [
        unpivot(kpis, "overview", "1", "'all'", *kpis.columns),
        unpivot(volumes, "overview", "rank_no", "table_name", "row_count"),
        unpivot(
            tables["loyal_customers"],
            "loyal",
            "rank_no",
            "customer_id",
            *loyalty_measures,
        ),
        unpivot(
            tables["weekday_sales"],
            "weekday",
            "rank_no",
            "weekday_name",
            "mean_revenue",
        ),
        unpivot(forecast, "forecast", "rank_no", month_label, "forecast", "actual"),
        unpivot(
            forecast.where("rank_no = 1"), "forecast", "rank_no", "product_name", "mae"
        ),
        unpivot(
            tables["recommendations"],
            "similar",
            "rank_no",
            "product_name",
            "similarity",
        ),
    ]
    highlight = "page IN ('weekday', 'similar') AND row_no = 1 AS highlight"
    return reduce(DataFrame.union, pages).selectExpr(
        "page", "measure", "row_no", "label", "amount", highlight
    )


def compute_kpi_overview(
    orders: DataFrame, customers_df: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with the order, customer and product counts, revenue and average ticket."""
    sales = orders.agg(
        count("*").alias("order_count"), money.total("total").alias("revenue")
    )
    return sales.select(
        "order_count",
        customers_df.agg(count("*")).scalar().alias("customer_count"),
        products.agg(count("*")).scalar().alias("product_count"),
        "revenue",
        money.ticket("revenue", "order_count").alias("ticket"),
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate sales for every combination of year, channel and category; null means all values.

    A plain cube with two distinct counts would expand each line 24 times. Since an order has a
    single year, channel and customer, order counts are additive once computed per category, and
    only the much smaller per-customer aggregates need the full cube. The partition count scales
    with the number of lines, so task size stays constant as sales grow.
    """
    dimensions = ["sale_year", "channel", "category_id"]

    def explode_rollup(column: str) -> Column:
        return explode(array(column, lit(None)))

    def sum_columns(*columns: str) -> list[Column]:
        return [F.sum(column).alias(column) for column in columns]

    def aggregate_by_customer(df: DataFrame, partition_key: str) -> DataFrame:
        return (
            df.repartition(num_partitions, partition_key)
            .withColumn("category_id", explode_rollup("category_id"))
            .groupBy(*order_keys)
            .agg(*sum_columns("units", "line_revenue"))
            .groupBy("customer_id", *dimensions)
            .agg(*sum_columns("units", "line_revenue"), count("*").alias("order_count"))
        )

    order_keys = ["order_id", "customer_id", *dimensions]
    lines_with_year = lines.withColumn("sale_year", year("sale_month"))
    sales = materialize(
        lines_with_year.selectExpr(
            *order_keys, "quantity AS units", "line_total AS line_revenue"
        )
    )
    num_partitions = get_partition_count(
        lines.sparkSession, sales.count(), LINES_PER_TASK
    )
    is_hot_order, is_hot_customer = _build_hot_key_conditions(
        sales, ["order_id", "customer_id"]
    )
    hot_sales = sales.where(is_hot_customer)
    hot_order_totals = (
        hot_sales.where(is_hot_order)
        .groupBy(*order_keys)
        .agg(*sum_columns("units", "line_revenue"))
    )
    return (
        aggregate_by_customer(sales.where(~is_hot_customer), "customer_id")
        .union(
            aggregate_by_customer(
                hot_sales.where(~is_hot_order).union(hot_order_totals), "order_id"
            )
        )
        .repartition(num_partitions, "customer_id", "category_id")
        .withColumn("sale_year", explode_rollup("sale_year"))
        .withColumn("channel", explode_rollup("channel"))
        .groupBy("customer_id", *dimensions)
        .agg(*sum_columns("units", "line_revenue", "order_count"))
        .groupBy(*dimensions)
        .agg(
            *sum_columns("units", "line_revenue", "order_count"),
            count("*").alias("customer_count"),
        )
        .withColumn("line_revenue", col("line_revenue").cast(money.TOTAL_TYPE))
    )


def _build_hot_key_conditions(df: DataFrame, keys: list[str]) -> list[Column]:
    """Build a predicate per key matching nulls and values that may exceed ``HOT_SHARE`` of rows."""
    frequent_values = df.freqItems(keys, HOT_SHARE).first()
    return [
        isnull(key) | col(key).isin([value for value in values if value is not None])
        for key, values in zip(keys, frequent_values, strict=True)
    ]
