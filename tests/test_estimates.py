"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.support import connect_duckdb, make_erp_df, rows, supplied
from tillwise.operators import sketches
from tillwise.plans import estimates
from tillwise.plans.statements import build_job_sql


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, awkward) -> str:
    return awkward if request.param == "awkward" else supplied("sf0.1")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_cardinality_is_within_five_percent(spark, data_dir):
    actual = rows(estimates.approx_column_cardinality(spark, data_dir))
    conn = connect_duckdb(data_dir)
    assert len(actual) == 41
    for table, column, non_null_count, estimate in actual:
        counts = conn.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(exact_non_null, exact_distinct)] = counts.fetchall()
        assert (non_null_count, estimate) == (
            exact_non_null,
            approx_count(exact_distinct),
        )


def test_cardinality_ignores_nulls_but_counts_empty_strings(spark):
    feed_df = make_erp_df(
        spark, "order_feed", [{"total": None, "status": s} for s in ("", " ", None)]
    )
    result_df = sketches.column_cardinality(feed_df.select("total", "status"))
    assert rows(result_df) == [("status", 2, 2), ("total", 0, 0)]


def test_quantile_rank_error_is_within_half_percent_for_large_group(spark):
    orders_df = spark.range(300_000, numPartitions=6).selectExpr(
        "'pos' AS channel",
        "date'2025-01-05' AS placed_at",
        "cast(hash(id) AS dec(18, 4)) AS total",
    )
    totals = sorted(orders_df.select("total").toArrow()["total"].to_pylist())
    _, _, count, *quantiles = sketches.estimate_monthly_total_quantiles(
        orders_df
    ).first()
    assert count == len(totals)
    for probability, value in zip((0.5, 0.95, 0.99), quantiles):
        assert bisect_left(totals, value) < bisect_right(totals, value)
        assert bisect_right(totals, value) / count == pytest.approx(
            probability, abs=0.005
        )


def test_quantiles_return_observed_totals_beyond_double_precision(spark):
    large_total = Decimal("99999999999999.9997")
    orders_df = make_erp_df(
        spark,
        "sales_orders",
        [{"total": total} for total in (-large_total, -large_total, large_total)],
    )
    assert sketches.estimate_monthly_total_quantiles(orders_df).first()[2:] == (
        3,
        -large_total,
        large_total,
        large_total,
    )


def test_distinct_buyers_are_deduplicated_across_trailing_year(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(f"""
        WITH lines AS ({build_job_sql("sales_lines_table")})
        SELECT category_id, m.sale_month, count(*) FILTER (l.sale_month = m.sale_month),
            count(DISTINCT customer_id) FILTER (l.sale_month = m.sale_month),
            count(DISTINCT customer_id)
        FROM (SELECT DISTINCT category_id, sale_month FROM lines) m
        JOIN lines l USING (category_id)
        WHERE date_diff('month', l.sale_month, m.sale_month) BETWEEN 0 AND 11
        GROUP BY ALL ORDER BY ALL""")
    expected = [
        (*row[:3], approx_count(row[3]), approx_count(row[4]))
        for row in exact_counts.fetchall()
    ]
    assert rows(estimates.approx_distinct_buyers(spark, data_dir)) == expected


def test_finds_frequent_variants_when_cardinality_far_exceeds_sketch_capacity(spark):
    variant_case_sql = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2"
    items_df = spark.range(600_000, numPartitions=6).selectExpr(
        f"{variant_case_sql} WHEN id % 600 IN (5, 7) THEN -3 ELSE id END AS product_variant_id"
    )
    assert rows(sketches.find_frequent_variants(items_df)) == [
        (-2, pytest.approx(3_000, abs=600), 600_000),
        (-1, pytest.approx(200_000, abs=600), 600_000),
    ]
