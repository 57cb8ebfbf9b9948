"""Tests for outlet lost sales and marketplace complementary products."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import connect_duckdb, records, supplied, write_shop
from tillwise.plans import learned


def test_stockouts_count_as_lost_demand_only_when_sales_stop(spark, tmp_path):
    """Twenty products each sell one unit a day, and the first two go out of stock at the end of May.

    The first has no sales in June, while the second keeps selling on back order.
    """
    days = [datetime(2025, 1, 1, 12) + timedelta(days=n) for n in range(365)]
    variants = range(1, 21)
    movements = [
        (v, "sale", -1, str(d))
        for v in variants
        for d in days
        if (v, d.month) != (1, 6)
    ]
    movements += [
        (v, "purchase", 151 if v < 3 else 999, "2025-01-01") for v in variants
    ]
    movements += [(v, "purchase", 999, "2025-07-01") for v in (1, 2)]
    movements += [
        (99, "adjustment", -1, "2025-03-01"),
        (3, "adjustment", -999, "2026-01-01"),
    ]
    columns = "product_variant_id movement_type quantity occurred_at"
    data_dir = write_shop(
        tmp_path,
        product_variants=[{"product_id": v, "sale_price": 10} for v in variants],
        outlet_movements=records(columns, *movements),
    )
    actual = learned.outlet_lost_sales(
        spark, data_dir, as_of=date(2025, 12, 31)
    ).collect()
    by_product_month = {(row.product_id, row.sale_month.month): row for row in actual}
    assert sorted(by_product_month) == [(1, 5), (1, 6), (2, 5), (2, 6)]
    no_sales = by_product_month[1, 6]
    back_ordered = by_product_month[2, 6]
    assert (no_sales.stockout_days, no_sales.back_order_days, no_sales.sold_units) == (
        30,
        0,
        0,
    )
    assert no_sales.lost_units == no_sales.demand_units == pytest.approx(30, rel=0.06)
    assert no_sales.lost_revenue == pytest.approx(10 * no_sales.lost_units, abs=0.01)
    assert (
        back_ordered.back_order_days,
        back_ordered.lost_units,
        back_ordered.demand_units,
    ) == (30, 0, 30)


def test_complements_co_occur_above_chance_in_holdout_baskets(spark):
    data_dir = supplied("sf0.01")
    complements = learned.marketplace_complements(
        spark, data_dir, until=date(2026, 1, 1)
    ).toArrow()
    with connect_duckdb(data_dir) as connection:
        connection.register("offers", complements)
        ((observed_count, chance_count),) = connection.sql("""
            WITH later AS (
                SELECT DISTINCT basket_id, product_id
                FROM marketplace_items JOIN product_variants v ON v.id = product_variant_id
                WHERE sold_at >= '2026-01-01' AND quantity > 0),
            sold AS (SELECT product_id, list(basket_id) AS baskets FROM later GROUP BY ALL)
            SELECT sum(len(list_intersect(a.baskets, b.baskets))),
                sum(len(a.baskets) * len(b.baskets)) / (SELECT count(DISTINCT basket_id) FROM later)
            FROM offers JOIN sold a USING (product_id) JOIN sold b ON b.product_id = complement_id
        """).fetchall()
    assert observed_count > 1.2 * chance_count > 0
