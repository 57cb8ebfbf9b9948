"""Estimate the sales lost while products were out of stock.

Exposure is measured in store orders rather than days, which controls for store size, seasonality
and closures. A variant's loss per order is its in-stock sales rate minus its out-of-stock sales
rate; the latter is not zero, because ledgers lag and customers place back orders.

That difference is mostly noise for a single variant. The lost share of demand is therefore pooled
across all variants first, and each variant's estimate is shrunk towards the pooled value unless
its own sales provide enough evidence. A stock item is one variant at one location.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.defaults import AS_OF
from tillwise.functions.dates import before, truncate_to_day, truncate_to_month
from tillwise.operators.inventory import (
    STOCK_KEYS,
    find_stockout_periods,
    compute_running_balances,
)
from tillwise.operators.joins import aggregate_joined, join_summary
from tillwise.operators.weekdays import build_calendar_dimension
from tillwise.sources.scratch import materialize

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96

# Floor on the share of demand served during a stockout, applied when estimating sampling noise.
_MIN_SERVED_SHARE = 0.05

# Cap the lost share: even when sales stop, an occasional sale is recorded after stock runs out.
_MAX_LOST_SHARE = 0.99

# A low-weight uniform component in the prior lets enough sales support any lost share on this grid.
_UNIFORM_SHARE_GRID = [step / 40 for step in range(41)]
_UNIFORM_PRIOR_WEIGHT = 0.02

# Pseudo-count, in units, that smooths a stock item's sales rate towards its variant's overall rate.
_PRIOR_UNITS = 5


def estimate_lost_sales(
    orders: DataFrame,
    lines: DataFrame,
    movements: DataFrame,
    variants: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate units sold, units lost and total demand per product and month with a stockout.

    ``lost_units_low`` and ``lost_units_high`` are the 95% confidence bounds on the expected loss.
    ``stockout_days`` is summed over the product's stock items, and ``lost_revenue`` is at list
    price. A stock item is tracked from its first movement. An inactive variant that was never
    restocked is treated as discontinued rather than out of stock.
    """
    end_date = as_of + timedelta(days=1)
    end_ts = lit(end_date.isoformat()).cast("timestamp_ntz")
    movements = movements.where(before("occurred_at", end_date))
    lines = lines.where(before("placed_at", end_date))
    stock_items = materialize(
        movements.groupBy(*STOCK_KEYS).agg(F.min("occurred_at").alias("started_at"))
    )
    order_counts = materialize(
        _compute_cumulative_store_orders(orders, stock_items, end_date)
    )
    ledger = materialize(_build_ledger_with_sales(movements, lines, stock_items))
    stockouts = materialize(
        _aggregate_monthly_stockouts(
            find_stockout_periods(ledger), end_ts, order_counts, variants
        )
    )
    exposures = _with_exposure(stock_items.withColumn("ended_at", end_ts), order_counts)
    lost_units = col("exposure_short") * col("loss_rate")
    monthly_sales = lines.groupBy("product_id", "sale_month").agg(
        F.sum("quantity").alias("sold_units")
    )
    return (
        join_summary(
            stockouts,
            _estimate_loss_rates(ledger, exposures, stockouts),
            "product_variant_id",
        )
        .where("days_short IS NOT NULL")
        .groupBy("product_id", "sale_month")
        .agg(
            F.round(F.sum("days_short"), 4).alias("stockout_days"),
            F.round(F.sum(lost_units), 4).alias("lost_units"),
            F.round(expr("sum(exposure_short * loss_rate_low)"), 4).alias(
                "lost_units_low"
            ),
            F.round(expr("sum(exposure_short * loss_rate_high)"), 4).alias(
                "lost_units_high"
            ),
            F.round(F.sum(lost_units * col("sale_price")), 2).alias("lost_revenue"),
        )
        .join(monthly_sales, ["product_id", "sale_month"], "left")
        .fillna(0, ["sold_units"])
        .withColumn("demand_units", col("sold_units") + col("lost_units"))
    )


def estimate_unmet_demand(
    movements: DataFrame, variants: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Estimate lost units per product and month with a stockout, from a ledger of every sale.

    If the balance kept falling during a stockout, customers placed back orders and nothing was
    lost; that time is reported as ``back_order_days`` and included in ``stockout_days``. In any
    other stockout, the stock item loses its usual share of the outlet's sales, estimated from the
    rest of its history. ``demand_units`` is ``sold_units`` plus the loss, and ``lost_revenue`` is
    at list price. A stock item is tracked from its first movement. Unknown variants are excluded.
    """
    end_date = as_of + timedelta(days=1)
    end_ts = lit(end_date.isoformat()).cast("timestamp_ntz")
    sold_units = expr("if(movement_type = 'sale', -quantity, 0)")
    movements = movements.where(before("occurred_at", end_date)).withColumn(
        "sold", sold_units
    )
    stock_items = materialize(
        movements.groupBy(*STOCK_KEYS).agg(
            F.min("occurred_at").alias("started_at"),
            F.sum("sold").cast("double").alias("sold"),
        )
    )
    sales = movements.where("sold > 0").withColumnRenamed("occurred_at", "placed_at")
    sale_counts = materialize(
        _compute_cumulative_store_orders(sales, stock_items, end_date)
    )
    stockouts = materialize(
        _with_exposure(
            _split_by_month(_classify_stockouts(movements), end_ts), sale_counts
        )
    )
    rates = _compute_sales_rates(
        _with_exposure(stock_items.withColumn("ended_at", end_ts), sale_counts),
        stockouts,
    )
    losses = join_summary(stockouts, rates, STOCK_KEYS).selectExpr(
        "product_variant_id",
        "sale_month",
        "days",
        "if(back_ordered, days, 0) AS back_order_days",
        "if(back_ordered, 0, exposure * rate) AS lost",
    )
    variant_sales = movements.select(
        STOCK_KEYS[0], truncate_to_month("occurred_at").alias("sale_month"), "sold"
    )
    catalogue = variants.selectExpr(
        "id AS product_variant_id", "product_id", "sale_price"
    )
    monthly_totals = aggregate_joined(
        losses.unionByName(variant_sales, allowMissingColumns=True).join(
            catalogue, "product_variant_id"
        ),
        ["product_id", "sale_month"],
        F.round(F.sum("days"), 4).alias("stockout_days"),
        F.round(F.sum("back_order_days"), 4).alias("back_order_days"),
        F.round(F.sum("lost"), 4).alias("lost_units"),
        F.round(expr("sum(lost * sale_price)"), 2).alias("lost_revenue"),
        zeroifnull(F.sum("sold")).alias("sold_units"),
    )
    demand = col("sold_units") + col("lost_units")
    return monthly_totals.where("stockout_days IS NOT NULL").withColumn(
        "demand_units", demand
    )


def _classify_stockouts(movements: DataFrame) -> DataFrame:
    """Return stockouts, flagged ``back_ordered`` if the balance fell below its starting value."""
    ledger = materialize(compute_running_balances(movements))
    out_of_stock = ledger.where("balance <= 0").selectExpr(
        *STOCK_KEYS, "occurred_at AS started_at", "balance"
    )
    periods = find_stockout_periods(ledger).join(
        out_of_stock, [*STOCK_KEYS, "started_at"]
    )
    return periods.withColumn("back_ordered", col("lowest_balance") < col("balance"))


def _compute_sales_rates(exposures: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Compute each stock item's smoothed ``rate``: units sold per outlet sale while orderable."""
    lost_exposure = stockouts.where("NOT back_ordered").selectExpr(
        *STOCK_KEYS, "0D AS sold", "-exposure"
    )
    sums = (greatest(F.sum(name), lit(0)).alias(name) for name in ("sold", "exposure"))
    totals = (
        exposures.select(*STOCK_KEYS, "sold", "exposure")
        .union(lost_exposure)
        .groupBy(*STOCK_KEYS)
        .agg(*sums)
    )
    variant_window = Window.partitionBy("product_variant_id")
    exposure_per_unit = try_divide(
        F.sum("exposure").over(variant_window), F.sum("sold").over(variant_window)
    )
    rate = try_divide(
        col("sold") + _PRIOR_UNITS, col("exposure") + _PRIOR_UNITS * exposure_per_unit
    )
    return totals.select(*STOCK_KEYS, zeroifnull(rate).alias("rate"))


def _build_ledger_with_sales(
    movements: DataFrame, lines: DataFrame, stock_items: DataFrame
) -> DataFrame:
    """Compute running balances, with units ``sold`` per timestamp after an item's first movement."""
    sales = lines.join(stock_items, STOCK_KEYS).where("placed_at > started_at")
    events = movements.selectExpr(
        *STOCK_KEYS, "occurred_at", "quantity", "0 AS sold"
    ).unionByName(
        sales.selectExpr(
            *STOCK_KEYS, "placed_at AS occurred_at", "0 AS quantity", "quantity AS sold"
        )
    )
    return compute_running_balances(events, "sold")


def _compute_cumulative_store_orders(
    orders: DataFrame, stock_items: DataFrame, end_date: date
) -> DataFrame:
    """Count orders per store and date, both on that ``day`` and over all ``earlier`` days."""
    calendar = build_calendar_dimension(
        stock_items, "started_at", ["location_id"], end=end_date
    )
    daily_orders = orders.groupBy(
        "location_id", truncate_to_day("placed_at").alias("calendar_date")
    ).count()
    running_total = F.sum("count").over(
        Window.partitionBy("location_id").orderBy("calendar_date")
    )
    return (
        calendar.join(daily_orders, ["location_id", "calendar_date"], "left")
        .fillna(0, ["count"])
        .select("location_id", "calendar_date", "count", running_total - col("count"))
        .toDF("location_id", "calendar_date", "day", "earlier")
    )


def _split_by_month(periods: DataFrame, end_ts: Column) -> DataFrame:
    """Split stockouts at month boundaries, closing any open periods at ``end_ts``."""
    months = sequence(
        truncate_to_month("started_at"),
        truncate_to_month("ended_at"),
        expr("INTERVAL 1 MONTH"),
    )
    return (
        periods.withColumn("restocked", isnotnull("ended_at"))
        .withColumn("ended_at", coalesce("ended_at", end_ts))
        .withColumn("sale_month", explode(months))
        .selectExpr(
            *periods.drop("started_at", "ended_at").columns,
            "sale_month",
            "restocked",
            "greatest(started_at, cast(sale_month AS timestamp_ntz)) AS started_at",
            "least(ended_at, cast(add_months(sale_month, 1) AS timestamp_ntz)) AS ended_at",
        )
        .where("started_at < ended_at")
        .withColumn("days", _days_between("started_at", "ended_at"))
    )


def _aggregate_monthly_stockouts(
    periods: DataFrame, end_ts: Column, order_counts: DataFrame, variants: DataFrame
) -> DataFrame:
    """Sum stockout exposure per variant and month, with and without discontinued stock items."""
    catalogue = variants.withColumnRenamed("id", "product_variant_id")
    return aggregate_joined(
        _with_exposure(_split_by_month(periods, end_ts), order_counts).join(
            catalogue, "product_variant_id"
        ),
        ["product_variant_id", "product_id", "sale_price", "sale_month"],
        F.sum("exposure").alias("exposure_out"),
        expr("sum(exposure) FILTER (WHERE is_active OR restocked) AS exposure_short"),
        expr("sum(days) FILTER (WHERE is_active OR restocked) AS days_short"),
    )


def _with_exposure(periods: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Add ``exposure``: the store's orders during each period, interpolated linearly within days."""
    for timestamp_col in ("started_at", "ended_at"):
        day_fraction = _days_between(
            "cast(calendar_date AS timestamp_ntz)", timestamp_col
        )
        cumulative_orders = col("earlier") + col("day") * day_fraction
        periods = (
            periods.withColumn("calendar_date", truncate_to_day(timestamp_col))
            .join(order_counts, ["location_id", "calendar_date"])
            .select(*periods.columns, cumulative_orders.alias(f"by_{timestamp_col}"))
        )
    return periods.withColumn("exposure", col("by_ended_at") - col("by_started_at"))


def _estimate_loss_rates(
    ledger: DataFrame, exposures: DataFrame, stockouts: DataFrame
) -> DataFrame:
    """Estimate each variant's lost units per store order in a stockout, with confidence bounds."""
    variant_key = "product_variant_id"
    sum_cols = ("sold", "squares", "sold_out", "exposure", "exposure_out")
    stockout_sales_sql = "if(balance - quantity > 0, 0, sold) AS sold_out"
    variant_stats = materialize(
        ledger.selectExpr(
            variant_key, "sold", "pow(sold, 2) AS squares", stockout_sales_sql
        )
        .unionByName(
            exposures.select(variant_key, "exposure"), allowMissingColumns=True
        )
        .unionByName(
            stockouts.select(variant_key, "exposure_out"), allowMissingColumns=True
        )
        .groupBy(variant_key)
        .agg(*(zeroifnull(F.sum(name)).cast("double").alias(name) for name in sum_cols))
        .withColumn(
            "out", expr("if(sold > 0 AND exposure > 0, exposure_out / exposure, NULL)")
        )
    )
    pooled_share, pooled_variance, between_variance = _estimate_pooled_share(
        variant_stats
    )
    share = col("share")
    # Observed sales understate demand by the lost units, and have sampling variance of their own.
    served_share = greatest(1 - share * col("out"), lit(_MIN_SERVED_SHARE))
    demand_rate = when(isnotnull("out"), col("sold") / col("exposure") / served_share)
    count_variance = try_divide(share**2 * col("squares"), col("sold") ** 2)
    margin_of_error = CONFIDENCE_Z_SCORE * sqrt(
        col("variance") + pooled_variance + count_variance
    )
    shares = {
        "loss_rate": share,
        "loss_rate_low": greatest(share - margin_of_error, lit(0.0)),
        "loss_rate_high": share + margin_of_error,
    }
    rates = (
        zeroifnull(demand_rate * value).alias(name) for name, value in shares.items()
    )
    return _with_posterior_shares(
        variant_stats, _build_prior(pooled_share, between_variance)
    ).select(variant_key, *rates)


def _estimate_pooled_share(variant_stats: DataFrame) -> tuple[float, float, float]:
    """Return the pooled lost share, its variance, and the between-variant variance.

    The pooled share is the Mantel-Haenszel estimate. The between-variant variance is the
    dispersion in excess of sampling noise.
    """
    out_share = col("out")
    sold = col("sold")
    stockout_sales = col("sold_out")
    expected = (sold - stockout_sales) * out_share
    observed = stockout_sales * (1 - out_share)
    informative_variants = variant_stats.where((out_share > 0) & (out_share < 1))
    total_expected, total_observed = informative_variants.agg(
        F.sum(expected), F.sum(observed)
    ).first()
    if not total_expected or total_expected < 0:
        return 0.0, 1 / CONFIDENCE_Z_SCORE**2, 0.0
    served_share = min(max(total_observed / total_expected, 0), 1)

    # A variant's residual has mean 0 at the pooled share, and grows linearly with its own share.
    residual = served_share * expected - observed
    sampling_variance = (
        col("squares")
        * max(served_share, _MIN_SERVED_SHARE)
        * out_share
        * (1 - out_share)
    )
    slope = (
        sold * out_share * (1 - out_share) / (1 - out_share + served_share * out_share)
    )
    pooled_variance, between_variance = informative_variants.agg(
        F.sum(sampling_variance) / total_expected**2,
        F.sum((residual**2 - sampling_variance) / sold) / F.sum(slope**2 / sold),
    ).first()
    return (
        round(1 - served_share, 9),
        round(pooled_variance, 12),
        round(max(between_variance, 0), 9),
    )


def _build_prior(mean: float, variance: float) -> list[tuple[float, float]]:
    """Build a discrete prior of (lost share, weight) with roughly the given mean and variance.

    Most of the weight is on three cases: sales continue, stop, or fall by the pooled share.
    """
    max_variance = mean * (1 - mean)
    endpoint_weight = min(variance / max_variance, 1) if max_variance else 0
    prior = [
        (0.0, endpoint_weight * (1 - mean)),
        (1.0, endpoint_weight * mean),
        (mean, 1 - endpoint_weight),
    ]
    prior += [
        (share, _UNIFORM_PRIOR_WEIGHT * mean / len(_UNIFORM_SHARE_GRID))
        for share in _UNIFORM_SHARE_GRID
    ]
    return [
        (min(share, _MAX_LOST_SHARE), weight) for share, weight in prior if weight > 0
    ]


def _with_posterior_shares(
    variant_stats: DataFrame, prior: list[tuple[float, float]]
) -> DataFrame:
    """Add the posterior mean (``share``) and ``variance`` of each variant's lost share."""
    prior_structs = ", ".join(
        f"struct({s}D AS share, {math.log(p)}D AS odds)" for s, p in prior
    )
    log_likelihood = "least(greatest(sold_out, 0), sold) * ln(1 - c.share) - sold * ln(1 - c.share * out)"
    # Scale the likelihood so that units sold together count as one observation.
    log_posterior = f"transform(choices, c -> c.odds + coalesce(try_divide(({log_likelihood}) * sold, squares), 0))"

    def moment(power: int) -> Column:
        weight = "exp(x - array_max(log_odds))"
        terms = (
            f"zip_with(choices, log_odds, (c, x) -> pow(c.share, {power}) * {weight})"
        )
        return expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")

    return (
        variant_stats.withColumn("choices", expr(f"array({prior_structs})"))
        .withColumn("log_odds", expr(log_posterior))
        .withColumns({"share": moment(1) / moment(0), "square": moment(2) / moment(0)})
        .withColumn("variance", expr("greatest(square - share * share, 0)"))
    )


def _days_between(start: str, end: str) -> Column:
    return expr(f"(({end} - {start}) DIV INTERVAL 1 SECOND) / 86400")
