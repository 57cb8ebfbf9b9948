"""Inventory analysis: ledger reconciliation, stock cover and stockout periods."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, struct, when

from tillwise.defaults import AS_OF, BASELINE_WINDOW
from tillwise.functions import money
from tillwise.functions.dates import add_months, before
from tillwise.operators.joins import aggregate_joined
from tillwise.operators.ordered import add_running_aggregate, slice_hot_groups
from tillwise.sources.scratch import materialize

# Stock is tracked per variant and location.
STOCK_KEYS = ["product_variant_id", "location_id"]

_TIME_ORDER = ["occurred_at"]


def get_latest_counts(levels: DataFrame) -> DataFrame:
    """Return the latest stock count per variant and location, breaking ties by lowest quantity."""
    latest = F.max(struct("updated_at", (-col("quantity_on_hand")).alias("deficit")))
    return levels.groupBy(*STOCK_KEYS).agg(
        latest["updated_at"].alias("counted_at"),
        (-latest["deficit"]).alias("counted_quantity"),
    )


def find_ledger_mismatches(levels: DataFrame, movements: DataFrame) -> DataFrame:
    """Find stock keys whose latest count is missing or differs from the ledger at count time."""
    latest_counts = materialize(get_latest_counts(levels))
    movements_until_count = movements.join(latest_counts, STOCK_KEYS, "left").where(
        "counted_at IS NULL OR occurred_at <= counted_at"
    )
    ledger = aggregate_joined(
        movements_until_count, STOCK_KEYS, F.sum("quantity").alias("ledger_quantity")
    )
    difference = col("counted_quantity") - col("ledger_quantity")
    return (
        latest_counts.join(ledger, STOCK_KEYS, "full")
        .withColumn("ledger_quantity", money.coalesce_zero("ledger_quantity"))
        .withColumn("difference", difference.cast(money.TOTAL_TYPE))
        .where("difference IS NULL OR difference != 0")
    )


def compute_running_balances(
    movements: DataFrame, *extra_sum_columns: str
) -> DataFrame:
    """Compute the net ``quantity`` and running ``balance`` per variant, location and timestamp."""
    sums = (F.sum(column).alias(column) for column in ("quantity", *extra_sum_columns))
    net_movements = materialize(movements.groupBy(*STOCK_KEYS, *_TIME_ORDER).agg(*sums))
    ledger = slice_hot_groups(net_movements, STOCK_KEYS, _TIME_ORDER)
    return add_running_aggregate(
        ledger, STOCK_KEYS, _TIME_ORDER, "balance", "sum", col("quantity")
    )


def find_stockout_periods(balances: DataFrame) -> DataFrame:
    """Find contiguous periods in which the :func:`compute_running_balances` balance is <= 0.

    Out-of-stock rows with the same next restock time are grouped into one period.
    """
    in_stock_at = when(col("balance") > 0, col("occurred_at"))
    return (
        add_running_aggregate(
            balances,
            STOCK_KEYS,
            _TIME_ORDER,
            "ended_at",
            "min",
            in_stock_at,
            backward=True,
        )
        .where("balance <= 0")
        .groupBy(*STOCK_KEYS, "ended_at")
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.min("balance").cast(money.TOTAL_TYPE).alias("lowest_balance"),
        )
        .select(*STOCK_KEYS, "started_at", "ended_at", "lowest_balance")
    )


def stockout_periods(movements: DataFrame) -> DataFrame:
    """Return stockout periods per variant and location; ``ended_at`` is null for ongoing ones."""
    return find_stockout_periods(compute_running_balances(movements))


def compute_stock_cover(
    products: DataFrame,
    variants: DataFrame,
    levels: DataFrame,
    lines: DataFrame,
    as_of: date = AS_OF,
    window_months: int = BASELINE_WINDOW,
    target_months: int = 3,
    excess_months: int = 12,
) -> DataFrame:
    """Classify each product's stock as short, ok or excess relative to its baseline demand.

    Demand is the mean over the ``window_months`` full months before ``as_of``. ``units_to_buy``
    raises the stock to ``target_months`` of cover; more than ``excess_months`` of cover is excess.
    """
    in_window = before("placed_at", add_months(as_of, 0)) & ~before(
        "placed_at", add_months(as_of, -window_months)
    )
    recent_sales = (
        lines.where(in_window)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    stock = (
        get_latest_counts(levels)
        .where("counted_quantity > 0")
        .join(
            variants.selectExpr("id AS product_variant_id", "product_id"),
            "product_variant_id",
        )
        .groupBy("product_id")
        .agg(F.sum("counted_quantity").alias("on_hand"))
    )
    # Scale by the window length instead of dividing, so that fractional demand compares exactly.
    units_sold = greatest("sold", lit(0))
    on_hand = money.coalesce_zero("on_hand")
    scaled_shortfall = units_sold * target_months - on_hand * window_months
    is_excess = on_hand * window_months > units_sold * excess_months
    return (
        products.selectExpr("id AS product_id")
        .join(recent_sales, "product_id", "left")
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            (units_sold / window_months).alias("monthly_demand"),
            on_hand.alias("on_hand"),
            money.safe_divide(on_hand * window_months, units_sold).alias(
                "months_of_cover"
            ),
            greatest(ceil(scaled_shortfall / window_months).cast("long"), lit(0)).alias(
                "units_to_buy"
            ),
            when(scaled_shortfall > 0, "short")
            .when(is_excess, "excess")
            .otherwise("ok")
            .alias("risk"),
        )
    )
