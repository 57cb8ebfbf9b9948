from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import make_erp_df, records, rows
from tillwise.functions import money
from tillwise.operators import customers
from tillwise.operators.identity import cluster_customer_identities
from tillwise.plans import customers as jobs
from tillwise.plans.shop import Shop


def test_metrics_include_empty_orders_and_exclude_customers_without_items(
    spark, miniature
):
    assert rows(jobs.customer_metrics(spark, miniature)) == [
        (1, Decimal("200.01"), 2, Decimal("100.01"), 3),
        (2, Decimal("200.02"), 2, Decimal("100.01"), 2),
        (3, Decimal("500.00"), 1, Decimal("500.00"), 1),
    ]


def test_loyal_customers_filters_before_limit_and_ranks_by_rounded_ticket(
    spark, miniature
):
    loyal_df = jobs.loyal_customers(spark, miniature, min_categories=2, k=2)
    assert rows(loyal_df, "rank_no", "customer_id") == [(1, 1), (2, 2)]


def test_top_category_breaks_ties_by_lowest_id(spark, miniature):
    shop = Shop(spark, miniature)
    cohort_df = jobs.loyal_customers(spark, miniature, min_categories=2, k=2)
    units_df = customers.sum_cohort_category_units(
        cohort_df, shop.lines, shop.categories
    )
    assert rows(units_df) == [(1, "Rope", 6), (2, "Sail", 6), (3, "Motor", 1)]
    assert rows(customers.top_category(cohort_df, shop.lines, shop.categories)) == [
        (1, "Rope", 6)
    ]


@pytest.mark.parametrize(
    ("revenue", "orders", "ticket"),
    [
        ("655737.20", 16, "40983.58"),
        ("815471.30", 20, "40773.57"),
        ("1087838.44", 26, "41839.94"),
        ("-0.01", 2, "-0.01"),
        ("0.0149", 3, "0.00"),
    ],
)
def test_half_cents_round_away_from_zero(spark, revenue, orders, ticket):
    ticket_col = money.ticket(
        lit(Decimal(revenue)).cast(money.TOTAL_TYPE), lit(orders).cast("long")
    )
    assert rows(spark.range(1).select(ticket_col)) == [(Decimal(ticket),)]


def test_identity_clustering_normalizes_values_and_ignores_placeholders_and_cross_column_matches(
    spark,
):
    # Synthetic contact details.
    customer_records = records(
        "id tax_id phone email",
        (9, "012.345", None, "n/d"),
        (4, "012345", "(11) 5", "n/d"),
        (7, "-", "115", "a@shop.example"),
        (8, "-", "", " A@Shop.example "),
        (2, "12345", "", None),
        (3, "115", "n/d", ""),
    )
    clusters_df = cluster_customer_identities(
        make_erp_df(spark, "customers", customer_records)
    )
    assert rows(clusters_df) == [
        (2, 2, 1),
        (3, 3, 1),
        (4, 4, 4),
        (7, 4, 4),
        (8, 4, 4),
        (9, 4, 4),
    ]
