"""Data integrity checks: orphaned foreign keys, amount mismatches and duplicate orders."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from tillwise.functions import money
from tillwise.operators.ordered import add_running_aggregate, slice_hot_groups
from tillwise.sources.scratch import create_literal_df


class ForeignKey(NamedTuple):
    """A child table column that references the ``id`` of a parent table."""

    child_table: str
    child_column: str
    parent_table: str


def count_orphan_references(
    load_table: Callable[[str], DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the orphaned child rows and unreferenced parent rows for each foreign key.

    Child and parent keys are unioned and aggregated instead of joined, so even a skewed key that
    covers a third of a table is reduced to a count before the shuffle.
    """
    key_dfs = []
    for fk_index, (child, column, parent) in enumerate(foreign_keys):
        key_dfs.append(load_table(child).selectExpr(str(fk_index), column, "1L", "0L"))
        key_dfs.append(load_table(parent).selectExpr(str(fk_index), "id", "0L", "1L"))
    counts = (
        reduce(DataFrame.union, key_dfs)
        .toDF("number", "key", "children", "parents")
        .groupBy("number", "key")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
        .groupBy("number")
        .agg(
            F.sum("children").alias("child_rows"),
            expr("sum(children) FILTER (WHERE parents = 0)").alias("orphan_rows"),
            expr("count_if(parents = 0)").alias("orphan_keys"),
            expr("sum(parents) FILTER (WHERE children = 0)").alias("unused_parents"),
        )
    )
    foreign_keys_df = create_literal_df(
        counts.sparkSession,
        [(fk_index, *foreign_key) for fk_index, foreign_key in enumerate(foreign_keys)],
        "number int, child_table string, child_column string, parent_table string",
    )
    return foreign_keys_df.join(counts, "number", "left").drop("number").fillna(0)


def find_amount_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile orders with their items, discounts and payments; return a row per failed check."""
    item_totals = items.groupBy("order_id").agg(F.sum("line_total").alias("billed"))
    payment_totals = (
        payments.where("status = 'paid'")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )

    def build_check(name: str, stated_column: str, computed: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            col(stated_column).alias("stated"),
            money.coalesce_zero(computed).alias("computed"),
        )

    checks = array(
        build_check("items", "subtotal", col("billed")),
        build_check("total", "total", col("subtotal") - col("discount_amount")),
        when(col("status") == "paid", build_check("payments", "total", col("paid"))),
    )
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .select("order_id", inline(checks))
        .where("stated != computed")
    )


def find_duplicate_orders(orders: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Find orders placed shortly after another with the same customer, store, channel and total."""
    keys = ["customer_id", "location_id", "channel", "total"]
    order_by = ["placed_at", "id"]
    sliced_orders = slice_hot_groups(orders.select(*keys, *order_by), keys, order_by)
    return (
        add_running_aggregate(
            sliced_orders,
            keys,
            order_by,
            "previous",
            "max",
            struct(*order_by),
            inclusive=False,
        )
        .withColumn("gap", col("placed_at") - col("previous.placed_at"))
        .where(f"gap <= INTERVAL {within_seconds} SECONDS")
        .selectExpr(
            "id AS order_id",
            "previous.id AS previous_order_id",
            "customer_id",
            "total",
            "gap DIV INTERVAL 1 SECOND AS gap_seconds",
        )
    )
