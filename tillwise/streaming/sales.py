"""Streaming queries over orders, items and payments that accept arbitrarily late data.

Micro-batches never scan the full history. Running totals live in Spark's state store, and retained
events are partitioned by month. Static tables are reduced to a lookup table at each stream start.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    sequence,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.defaults import BASELINE_WINDOW, LOYAL_MIN_CATEGORIES
from tillwise.functions import money
from tillwise.functions.dates import (
    from_microseconds,
    month_no,
    truncate_to_month,
    to_microseconds,
)
from tillwise.operators.joins import join_summary
from tillwise.operators.payments import (
    SETTLEMENT_HOURS,
    filter_completed_payments,
    settlements,
)
from tillwise.operators.sales import build_variant_catalogue
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Transaction, Warehouse
from tillwise.streaming.sink import start_transactional_sink, state_buckets
from tillwise.streaming.state import aggregate_with_state, pre_aggregate

CUSTOMER_METRICS = "customer_metrics"
MONTHLY_DEMAND = "monthly_demand"
SETTLEMENTS = "settlements"

_SETTLEMENT_EVENTS = "settlements_events"


def start_customer_metrics_stream(
    order_stream: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    min_categories: int = LOYAL_MIN_CATEGORIES,
) -> StreamingQuery:
    """Maintain each customer's order metrics and the time they reached ``min_categories``."""
    warehouse.ensure(
        {
            CUSTOMER_METRICS: f"customer_id bigint, revenue {money.TOTAL_TYPE}, frequency bigint,"
            " ticket decimal(18,2), category_count bigint, qualified_at timestamp_ntz",
        }
    )
    order_categories_df = materialize(
        items.join(build_variant_catalogue(variants, products), "product_variant_id")
        .selectExpr("order_id AS id", "category_id")
        .distinct()
    )
    # Each order produces one row for its totals, plus one per distinct category in its line items.
    orders_df = order_stream.withColumn("first_at", to_microseconds("placed_at"))
    spend_df = orders_df.selectExpr(
        "customer_id",
        "false AS is_category",
        "0L AS category_id",
        "first_at",
        f"cast(zeroifnull(total) AS {money.TOTAL_TYPE}) AS revenue",
        "1L AS orders",
    )
    purchases_df = orders_df.join(order_categories_df, "id")
    changes_df = aggregate_with_state(
        spend_df.union(
            purchases_df.selectExpr(
                "customer_id", "true", "category_id", "first_at", "0", "0"
            )
        ),
        "customer_id",
        ["is_category", "category_id"],
        state_buckets(warehouse, CUSTOMER_METRICS, order_categories_df),
        first_at="min",
        revenue="sum",
        orders="sum",
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        first_purchase_times = sort_array(
            collect_list(when(col("is_category"), col("first_at")))
        )
        metrics_df = (
            batch_df.groupBy("customer_id")
            .agg(
                money.total("revenue").alias("revenue"),
                F.sum("orders").alias("frequency"),
                money.ticket(money.total("revenue"), F.sum("orders")).alias("ticket"),
                count_if("is_category").alias("category_count"),
                get(first_purchase_times, min_categories - 1).alias("qualified_at"),
            )
            .withColumn("qualified_at", from_microseconds("qualified_at"))
        )
        transaction.upsert(CUSTOMER_METRICS, metrics_df, ["customer_id"])

    return start_transactional_sink(
        changes_df.where("status != 'old'"),
        warehouse,
        CUSTOMER_METRICS,
        process_batch,
        every,
    )


def start_monthly_demand_stream(
    orders: DataFrame,
    item_stream: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    window: int = BASELINE_WINDOW,
) -> StreamingQuery:
    """Maintain each product's monthly units sold and next-month forecast from streamed items.

    A late item updates its month and the forecasts that depend on it. Only changed rows are
    written.
    """
    warehouse.ensure(
        {
            MONTHLY_DEMAND: "product_id bigint, sale_month date, units bigint, next_forecast double"
        }
    )
    order_months_df = materialize(
        orders.select(
            col("id").alias("order_id"),
            truncate_to_month("placed_at").alias("sale_month"),
        )
    )
    product_lookup_df = build_variant_catalogue(variants, products).select(
        "product_variant_id", "product_id"
    )
    items_df = item_stream.selectExpr(
        "order_id", "product_variant_id", "bigint(quantity) AS units"
    )
    dated_items_df = items_df.fillna(0, ["units"]).join(order_months_df, "order_id")
    # AQE does not split skewed streaming joins, so pre-aggregate hot keys before the join.
    variant_units_df = pre_aggregate(
        dated_items_df, ["product_variant_id", "sale_month"], units="sum"
    )
    product_units_df = variant_units_df.join(
        materialize(product_lookup_df), "product_variant_id"
    )

    month, status = col("month_no"), col("status")
    product_window = Window.partitionBy("product_id").orderBy(month)

    def compute_forecast(row_filter: Column) -> Column:
        units = when(row_filter, col("units"))
        first_month = F.min(when(isnotnull(units), month)).over(product_window)
        moving_avg = (
            F.sum(units).over(product_window.rangeBetween(1 - window, 0)) / window
        )
        return when(month - (window - 1) >= first_month, moving_avg)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        key_cols = ["product_id", "sale_month"]
        updates_df = (
            batch_df.withColumn("month_no", month_no("sale_month"))
            .select(
                "*",
                compute_forecast(status != "old").alias("next_forecast"),
                compute_forecast(status != "new").alias("old_forecast"),
            )
            .where(
                "status = 'new' OR (status = 'kept' AND NOT next_forecast <=> old_forecast)"
            )
        )
        transaction.upsert(
            MONTHLY_DEMAND,
            updates_df.select(*key_cols, "units", "next_forecast"),
            key_cols,
        )

    num_buckets = state_buckets(warehouse, MONTHLY_DEMAND, order_months_df)
    changes_df = aggregate_with_state(
        product_units_df, "product_id", ["sale_month"], num_buckets, units="sum"
    )
    return start_transactional_sink(
        changes_df, warehouse, MONTHLY_DEMAND, process_batch, every
    )


def start_settlements_stream(
    order_stream: DataFrame,
    payment_stream: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the amount paid within a week of each order, whichever side arrives first.

    Spark's stream-stream outer join would delay an unpaid order until the watermark passed it and
    drop late data. This query emits the order immediately and updates it as payments arrive.
    """
    event_time = coalesce("placed_at", "paid_at")
    grace_period = expr(f"INTERVAL {SETTLEMENT_HOURS} HOURS")
    events_df = (
        order_stream.selectExpr("id AS order_id", "placed_at", "total")
        .unionByName(
            filter_completed_payments(payment_stream), allowMissingColumns=True
        )
        .withColumn("month", month_no(event_time))
    )
    warehouse.ensure({_SETTLEMENT_EVENTS: events_df.schema}, "month")
    warehouse.ensure(
        {
            SETTLEMENTS: f"order_id bigint, payment_count bigint, paid_amount {money.TOTAL_TYPE},"
            " last_paid_at timestamp_ntz, settled boolean",
        }
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        # Prune partitions: an affected order and its payments are within a grace period of the event.
        month_range = sequence(
            month_no(event_time - grace_period), month_no(event_time + grace_period)
        )
        months = [
            month
            for (month,) in batch_df.select(explode(month_range)).distinct().collect()
        ]
        pruned_events_df = transaction.read(_SETTLEMENT_EVENTS).where(
            col("month").isin(months)
        )
        batch_order_ids_df = batch_df.select("order_id").distinct()
        stored_events_df = join_summary(
            pruned_events_df, batch_order_ids_df, "order_id", "left_semi"
        )

        order_cols = ["order_id", "placed_at", "total"]
        newly_paid_df = (
            stored_events_df.select(order_cols)
            .join(batch_df.select("order_id", "paid_at"), "order_id")
            .where(
                col("paid_at").between(
                    col("placed_at"), col("placed_at") + grace_period
                )
            )
        )
        newly_placed_df = batch_df.select(order_cols).dropna(subset="placed_at")
        orders_df = newly_paid_df.select(order_cols).distinct().union(newly_placed_df)
        payments_df = stored_events_df.union(batch_df).select(
            "order_id", "paid_at", "amount"
        )
        settlements_df = settlements(
            orders_df.withColumnRenamed("order_id", "id"), payments_df
        )
        transaction.upsert(SETTLEMENTS, settlements_df, ["order_id"])
        transaction.append(_SETTLEMENT_EVENTS, batch_df.hint("rebalance", "month"))

    return start_transactional_sink(
        events_df, warehouse, SETTLEMENTS, process_batch, every
    )
