"""Check whether orders were paid within the settlement window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillwise.functions import money
from tillwise.operators.joins import aggregate_joined

SETTLEMENT_HOURS = 168


def filter_completed_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that can settle an order: status ``paid`` with a non-null ``paid_at``."""
    completed_payments = payments.where("status = 'paid' AND paid_at IS NOT NULL")
    return completed_payments.select("order_id", "paid_at", "amount")


def settlements(
    orders: DataFrame, completed_payments: DataFrame, hours: int = SETTLEMENT_HOURS
) -> DataFrame:
    """Sum each order's payments within ``hours`` of placement and flag if they cover its total."""
    order_totals = orders.selectExpr("id AS order_id", "placed_at", "total")
    in_window = f"paid_at BETWEEN placed_at AND placed_at + INTERVAL {hours} HOURS"
    payment_totals = aggregate_joined(
        completed_payments.join(order_totals, "order_id").where(in_window),
        ["order_id"],
        count("*").alias("payments"),
        F.sum("amount").alias("paid"),
        F.max("paid_at").alias("last_paid_at"),
    )
    return order_totals.join(payment_totals, "order_id", "left").select(
        "order_id",
        coalesce("payments", lit(0)).alias("payment_count"),
        money.coalesce_zero("paid").alias("paid_amount"),
        "last_paid_at",
        (money.coalesce_zero("paid") >= col("total")).alias("settled"),
    )
