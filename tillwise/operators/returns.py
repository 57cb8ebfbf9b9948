"""Sales net of returns. Returns are attributed to the original line, regardless of return date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, zeroifnull

from tillwise.functions import money
from tillwise.operators.joins import join_summary

SALE_KEYS = ["customer_id", "product_id", "sale_month"]


def match_returns(
    return_items: DataFrame, returns: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add its sales line's :data:`SALE_KEYS` to each returned item, and a ``reason`` if unmatched."""
    known_returns = returns.selectExpr(
        "id AS return_id", "true AS has_return"
    ).distinct()
    sales = lines.selectExpr("item_id AS order_item_id", *SALE_KEYS, "true AS has_line")
    reason = when(isnull("has_line"), "no_such_line")
    reason = reason.when(isnull("has_return"), "no_such_return")
    return (
        join_summary(return_items, known_returns, "return_id", "left")
        .join(sales, "order_item_id", "left")
        .select(*return_items.columns, *SALE_KEYS, reason.alias("reason"))
    )


def net_sales(lines: DataFrame, matched_returns: DataFrame) -> DataFrame:
    """Compute units and revenue by :data:`SALE_KEYS`, gross and net of ``matched_returns``.

    Refunds reduce both units and revenue; exchanges reduce neither. Net values may be negative.
    """

    def sum_for_action(action: str, amount: Column) -> Column:
        return money.total(when(col("action") == action, amount))

    units = col("returned")
    refund_amount = F.round(col("returned") * col("unit_refund_amount"), 4)
    sold_units = zeroifnull(F.sum("quantity"))
    returned_units = sum_for_action("refund", units)
    gross_revenue = money.total("line_total")
    refunds = sum_for_action("refund", refund_amount)
    return_lines = matched_returns.selectExpr(
        *SALE_KEYS, "action", "quantity AS returned", "unit_refund_amount"
    )
    return (
        lines.select(*SALE_KEYS, "quantity", "line_total")
        .unionByName(return_lines, allowMissingColumns=True)
        .groupBy(*SALE_KEYS)
        .agg(
            sold_units.alias("sold_units"),
            returned_units.alias("returned_units"),
            sum_for_action("exchange", units).alias("exchanged_units"),
            (sold_units - returned_units).cast(money.TOTAL_TYPE).alias("net_units"),
            gross_revenue.alias("gross_revenue"),
            refunds.alias("refunds"),
            (gross_revenue - refunds).cast(money.TOTAL_TYPE).alias("net_revenue"),
        )
    )


def compute_net_totals(
    net_sales_df: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Sum one measure of :func:`net_sales`, grouped by a subset of its keys."""
    return net_sales_df.groupBy(*keys).agg(money.total(measure).alias(measure))
