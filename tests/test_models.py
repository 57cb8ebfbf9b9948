"""Tests that the models beat their baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import (
    connect_duckdb,
    make_erp_df,
    records,
    rows,
    count_shuffled_rows,
    supplied,
    write_shop,
)
from tillwise.functions.dates import add_months
from tillwise.models import complements, demand, repurchase, segments, tastes
from tillwise.operators.demand import monthly_demand
from tillwise.plans import learned
from tillwise.plans.shop import Shop
from tillwise.plans.statements import build_job_sql
from tillwise.sources.scratch import create_literal_df
from tillwise.sources.warehouse import Warehouse


def read_sales_lines(data_dir: str):
    return connect_duckdb(data_dir).sql(build_job_sql("sales_lines_table")).df()


def test_demand_model_beats_moving_average_baseline(spark, tmp_path):
    data_dir = supplied("sf0.1")
    result_pdf = learned.learned_demand_forecast(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    lines_pdf = read_sales_lines(data_dir)
    established_ids = set(lines_pdf[lines_pdf.placed_at < "2025-11-01"].product_id)
    expected_pdf = (
        connect_duckdb(data_dir).sql(build_job_sql("seasonal_demand_forecast")).df()
    )
    expected_pdf = expected_pdf[expected_pdf.product_id.isin(established_ids)]
    sort_keys = ["product_id", "sale_month"]
    compare_cols = ["product_id", "baseline", "actual"]
    np.testing.assert_allclose(
        result_pdf.sort_values(sort_keys)[compare_cols],
        expected_pdf.sort_values(sort_keys)[compare_cols],
    )

    def rmse(column: str) -> float:
        return np.sqrt(((result_pdf[column] - result_pdf.actual) ** 2).mean())

    assert (result_pdf.forecast >= 0).all() and rmse("forecast") < 0.95 * rmse(
        "baseline"
    )
    report_df = Warehouse(spark, str(tmp_path)).read("learned_forecast_errors")
    assert dict(rows(report_df, "method", "rmse")) == pytest.approx(
        {"model": rmse("forecast"), "baseline": rmse("baseline")}
    )


def test_demand_model_learns_seasonality_that_moving_average_lags(spark):
    seasonality = [9, 6, 3, 2, 2, 2, 2, 2, 2, 2, 3, 5]
    months = [add_months(date(2021, 1, 1), n) for n in range(63)]
    sales = [
        (p, 1, m, 5 * p * seasonality[m.month - 1]) for p in range(1, 9) for m in months
    ]
    edge_cases = [
        (20, 9, months[0], -3),
        (21, 1, months[57], 0),
        (22, 1, months[58], 50),
    ]
    schema = "product_id long, category_id long, sale_month date, units long"
    forecast_df = demand.learned_forecast(
        create_literal_df(spark, sales + edge_cases, schema)
    )
    assert Counter(rows(forecast_df, "product_id")) == {
        (p,): 3 for p in [*range(1, 9), 20, 21]
    }
    rmse_by_method = dict(
        rows(demand.evaluate_forecasts(forecast_df), "method", "rmse")
    )
    assert rmse_by_method["model"] < 0.1 * rmse_by_method["baseline"]


def test_demand_model_has_no_lookahead_leakage(spark, awkward):
    original_df = monthly_demand(
        Shop(spark, awkward).lines, ["product_id", "category_id"]
    )
    perturbed_df = original_df.withColumn(
        "units", expr("if(sale_month >= '2026-02-01', 900, units)")
    )
    before, after = (
        rows(demand.learned_forecast(series_df), "sale_month", "product_id", "forecast")
        for series_df in (
            original_df,
            perturbed_df.where("sale_month < '2026-02-01' OR product_id > 9"),
        )
    )
    march_start = len(before) * 2 // 3
    assert before[:march_start] == after[:march_start] and before != after


def test_recommender_beats_popularity_baseline(spark, tmp_path):
    data_dir = supplied("sf0.1")
    recommendations = defaultdict(list)
    for customer, _, product, score in rows(
        learned.learned_recommendations(spark, data_dir, output_dir=str(tmp_path))
    ):
        recommendations[customer].append((product, score))
    lines_pdf = read_sales_lines(data_dir)
    is_train = lines_pdf.placed_at < "2026-01-01"
    train_purchases = lines_pdf[is_train].groupby("customer_id").product_id.agg(set)
    test_purchases = lines_pdf[~is_train].groupby("customer_id").product_id.agg(set)
    buyer_counts = Counter(
        product for products in train_purchases for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    assert set(recommendations) == set(train_purchases.index)
    for customer, purchased in train_purchases.items():
        products, scores = zip(*recommendations[customer])
        assert len(set(products) - purchased) == 5 and list(scores) == sorted(
            scores, reverse=True
        )
        popular = [
            product
            for product in popularity_ranking[: len(purchased) + 5]
            if product not in purchased
        ][:5]
        hits["learned"] += len(
            test_purchases.get(customer, set()).intersection(products)
        )
        hits["popularity"] += len(
            test_purchases.get(customer, set()).intersection(popular)
        )
    assert hits["learned"] > 2 * hits["popularity"]
    report_df = Warehouse(spark, str(tmp_path)).read("learned_recommendations_hits")
    assert dict(rows(report_df, "method", "hits")) == hits


def recommend_from_sequential_neighbors(
    spark, products_by_customer: dict[int, list[int]]
):
    """Recommend using the next 20 IDs as each product's neighbors, nearest weighted highest."""
    purchases = [
        (customer, product)
        for customer in products_by_customer
        for product in products_by_customer[customer]
    ]
    neighbors = [
        (p, p + offset, 1 / 2**offset) for p in range(1_000) for offset in range(1, 21)
    ]
    return tastes.recommend(
        create_literal_df(spark, purchases, "customer_id long, product_id long"),
        create_literal_df(
            spark, neighbors, "product_id long, offered_id long, chance double"
        ),
        create_literal_df(
            spark, [], "customer_id long, product_id long, buyer_count long"
        ),
    )


def test_recommend_shuffles_neighbor_scores_as_one_row_per_purchase(spark):
    products_by_customer = {
        customer: list(range(customer, 1_000, 25)) for customer in range(25)
    }
    assert (
        count_shuffled_rows(
            recommend_from_sequential_neighbors(spark, products_by_customer)
        )
        < 4 * 1_000
    )


def test_recommend_sums_scores_across_tasks_and_excludes_purchased_products(
    spark, monkeypatch
):
    monkeypatch.setattr(tastes, "PURCHASES_PER_TASK", 1)
    recommendations_df = recommend_from_sequential_neighbors(
        spark, {1: [0, 1, 3], 2: [7]}
    )
    assert rows(recommendations_df, "customer_id", "product_id", "score") == [
        (1, 2, 0.75),
        *((1, 4 + offset, 0.6875 / 2**offset) for offset in range(4)),
        *((2, 8 + offset, 0.5 / 2**offset) for offset in range(5)),
    ]


def test_holdout_purchases_are_excluded_from_training_and_candidates(spark, miniature):
    recommendations_df = learned.learned_recommendations(
        spark, miniature, test_start=date(2025, 4, 1)
    )
    assert rows(recommendations_df, "customer_id", "rank_no", "product_id") == [
        (2, 1, 12)
    ]


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
def test_segments_reduce_variance_and_report_distance_to_centroid(
    spark, awkward, tmp_path, tables
):
    data_dir = awkward if tables == "awkward" else supplied("sf0.01")
    result_pdf = learned.customer_segments(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    result_pdf = result_pdf.set_index("customer_id").sort_index()
    counts = (
        read_sales_lines(data_dir)
        .groupby(["customer_id", "category_id"])
        .size()
        .unstack(fill_value=0)
    )
    mixes = counts.div(counts.sum(axis=1), axis=0)
    centroids = mixes.groupby(result_pdf.segment).transform("mean")
    assert result_pdf.line_count.equals(counts.sum(axis=1)) and set(
        result_pdf.segment
    ) == set(range(5))
    np.testing.assert_allclose(
        result_pdf.distance, ((mixes - centroids) ** 2).sum(axis=1), atol=1e-12
    )
    assert (
        result_pdf.distance.sum()
        <= 0.9 * ((mixes - mixes.mean()) ** 2).to_numpy().sum()
    )
    profiles_df = Warehouse(spark, str(tmp_path)).read("segment_profiles")
    assert dict(rows(profiles_df, "segment", "segment_size")) == Counter(
        result_pdf.segment
    )


@pytest.mark.parametrize(("size", "mixes"), [(1, 1), (90, 3), (90, 6)])
def test_identical_mixes_share_segment_and_empty_segments_are_filled(
    spark, size, mixes
):
    lines_df = spark.range(size).selectExpr(
        "id % 60 AS customer_id", f"id % {mixes} AS category_id"
    )
    segments_df = segments.assign_segments(segments.compute_customer_mixes(lines_df))
    refilled_df = segments.fill_empty_segments(
        segments_df.withColumn("segment", lit(0)), 5
    )
    for assigned_df in (segments_df, refilled_df):
        mix_segment_pairs = set(
            rows(assigned_df.selectExpr(f"customer_id % {mixes}", "segment"))
        )
        assert len(mix_segment_pairs) == mixes and len(
            {segment for _, segment in mix_segment_pairs}
        ) == min(mixes, 5)


def test_finds_segments_that_differ_only_in_rare_categories(spark):
    """All customers buy from 300 common categories; each of five groups also has a unique one."""
    lines_df = spark.range(100 * 400).selectExpr(
        "id DIV 400 AS customer_id",
        "if(id % 400 < 300 + id DIV 2000, id % 400 % 300, 1000 + id DIV 400 % 5) AS category_id",
    )
    assigned_df = segments.assign_segments(segments.compute_customer_mixes(lines_df))
    group_segment_pairs = set(
        rows(assigned_df.selectExpr("customer_id % 5", "segment"))
    )
    assert (
        len(group_segment_pairs)
        == len({segment for _, segment in group_segment_pairs})
        == 5
    )


def test_demand_features_cover_every_training_month_except_first(spark):
    series_df = spark.range(72).selectExpr(
        "1L AS product_id",
        "1L AS category_id",
        "add_months(DATE '2020-01-01', int(id)) AS sale_month",
        "id AS units",
    )
    features_df = demand.build_demand_features(series_df, [date(2026, 1, 1)])
    assert features_df.where("sale_month < '2026-01-01'").count() == 71


def test_repurchase_model_meets_auc_threshold_without_leakage(spark, tmp_path):
    data_dir = supplied("sf0.01")
    predictions_df = learned.repurchase_propensity(
        spark, data_dir, output_dir=str(tmp_path)
    )
    expected = connect_duckdb(data_dir).sql("""
        SELECT customer_id, count(*) FILTER (placed_at < '2026-01-01') AS past,
            bool_or(placed_at >= '2026-01-01' AND placed_at < '2026-04-01')
        FROM sales_orders GROUP BY customer_id HAVING past > 0 ORDER BY customer_id""")
    assert (
        rows(predictions_df, "customer_id", "past_orders", "repurchased")
        == expected.fetchall()
    )
    result_pdf = predictions_df.toPandas()
    positive_scores, negative_scores = (
        result_pdf.probability[result_pdf.repurchased == label].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75 and result_pdf.probability.between(0, 1).all()
    report = Warehouse(spark, str(tmp_path)).read("repurchase_quality").first()
    assert report.auc == pytest.approx(auc, abs=0.001)
    past_orders_df = Shop(spark, data_dir).orders.where("placed_at < '2026-01-01'")
    past_only_predictions_df = repurchase.predict_repurchase_propensity(past_orders_df)
    assert rows(past_only_predictions_df.drop("repurchased")) == rows(
        predictions_df.drop("repurchased")
    )


def test_repurchase_model_separates_active_from_churned_customers(spark):
    months = [str(add_months(date(2023, 1, 1), n)) for n in range(38)]
    orders = [
        (c, month)
        for c in range(20)
        for month in (months if c % 2 else months[: c + 1])
    ]
    orders += [
        (50, "2025-12-31 23:59:59.999999"),
        (50, "2026-04-01"),
        (51, "2026-01-01"),
    ]
    orders_df = make_erp_df(
        spark, "sales_orders", records("customer_id placed_at", *orders)
    )
    *existing_customers, new_customer = rows(
        repurchase.predict_repurchase_propensity(orders_df)
    )
    assert [
        (probability > 0.5, repurchased)
        for _, _, probability, repurchased in existing_customers
    ] == [(0, 0), (1, 1)] * 10
    assert (new_customer[0], new_customer[1], new_customer[3]) == (50, 1, False)


def test_complements_fall_back_to_text_for_unsold_products_and_exclude_substitutes(
    spark,
):
    complement_by_type = {"tent": "peg", "stove": "gas", "lamp": "battery"}
    product_types = [*complement_by_type, *complement_by_type.values()]
    products = [
        {
            "id": 10 * type_index + model_index,
            "name": f"{['Blue', 'Light', 'Big', 'Red'][model_index]} {product_type} {model_index}",
            "description": None if model_index else "for the outdoors",
            "category_id": type_index // 3,
        }
        for type_index, product_type in enumerate(product_types)
        for model_index in range(4)
    ]
    rng, basket_items = random.Random(2), set()
    for order_id in range(600):
        main_base_id = 10 * rng.randrange(3)
        basket_items |= {
            (order_id, base_id + rng.randrange(3))
            for base_id in (main_base_id, main_base_id, main_base_id + 30)
        }
    actual = complements.learn_complements(
        make_erp_df(spark, "products", products),
        make_erp_df(spark, "categories", [{"id": 0}]),
        create_literal_df(spark, basket_items, "order_id bigint, product_id bigint"),
    ).collect()
    complement_by_type |= {
        accessory: main for main, accessory in complement_by_type.items()
    }
    top_complements = {row.product_id: row for row in actual if row.rank_no == 1}
    assert len(top_complements) == len(products)
    assert all(
        row.product_id // 10 != row.complement_id // 10 and row.lift > 1
        for row in actual
    )
    for product_id, row in top_complements.items():
        assert (
            product_types[row.complement_id // 10]
            == complement_by_type[product_types[product_id // 10]]
        )
        assert row.basis == ("text" if product_id % 10 == 3 else "baskets")


def test_estimates_lost_sales_during_stockout(spark, tmp_path):
    """Three products each have a demand of one unit per day, but all show no stock in June.

    The first stops selling, the second keeps selling because its stock ledger lags, and the
    third is discontinued.
    """
    days = [datetime(2025, 1, 1, 12) + timedelta(days=n) for n in range(365)]
    sales = [(n, 1) for n, day in enumerate(days) if day.month != 6]
    sales += [(n, 2) for n in range(365)] + [(n, 3) for n in range(151)]
    movements = [(variant, -1, str(days[n])) for n, variant in sales]
    movements += [(variant, 151, "2025-01-01") for variant in (1, 2, 3)]
    movements += [(variant, 999, "2025-07-01") for variant in (1, 2)]
    data_dir = write_shop(
        tmp_path,
        products=[{}, {}, {}],
        product_variants=records(
            "product_id sale_price is_active",
            (1, 10, True),
            (2, 10, True),
            (3, 10, False),
        ),
        sales_orders=[{"id": n, "placed_at": str(day)} for n, day in enumerate(days)],
        order_items=records("order_id product_variant_id", *sales),
        stock_movements=records("product_variant_id quantity occurred_at", *movements),
    )
    estimate_df = learned.lost_sales_estimate(spark, data_dir, as_of=date(2025, 12, 31))
    stockout, ledger_lag = (
        estimate_df.where("sale_month = '2025-06-01'").orderBy("product_id").collect()
    )
    assert (stockout.product_id, stockout.stockout_days, stockout.sold_units) == (
        1,
        30,
        0,
    )
    assert 20 < stockout.lost_units == stockout.demand_units <= 30
    assert stockout.lost_revenue == pytest.approx(10 * stockout.lost_units, abs=0.01)
    assert (ledger_lag.product_id, ledger_lag.sold_units) == (
        2,
        30,
    ) and ledger_lag.lost_units < 1


@pytest.mark.parametrize("lost_share", [0, 0.7])
def test_total_lost_sales_is_not_biased_by_per_product_noise(
    spark, tmp_path, lost_share
):
    """Simulate Poisson sales for 400 slow-moving products, each out of stock 30 of 200 days."""
    rng = np.random.default_rng(5)
    variants = range(1, 401)
    days = [datetime(2025, 1, 1) + timedelta(days=n) for n in range(200)]
    sales, movements, stockout_demand = [], [], 0
    for variant in variants:
        rate, stockout_start = rng.uniform(0.05, 0.6), int(rng.integers(10, 160))
        fill_rate = np.where(
            np.isin(range(200), range(stockout_start, stockout_start + 30)),
            1 - lost_share,
            1,
        )
        units = rng.poisson(rate * fill_rate)
        sales += [(day, variant, units[day]) for day in np.flatnonzero(units)]
        movements += [
            (variant, n, str(days[d]))
            for n, d in ((1, 0), (-1, stockout_start), (1, stockout_start + 30))
        ]
        stockout_demand += 30 * rate
    data_dir = write_shop(
        tmp_path,
        products=[{} for _ in variants],
        product_variants=[{"product_id": variant} for variant in variants],
        sales_orders=[
            {"id": n, "placed_at": str(d.replace(hour=12))} for n, d in enumerate(days)
        ],
        order_items=records("order_id product_variant_id quantity", *sales),
        stock_movements=records("product_variant_id quantity occurred_at", *movements),
    )
    estimate_df = learned.lost_sales_estimate(spark, data_dir, as_of=days[-1].date())
    totals_df = estimate_df.groupBy().sum(
        "lost_units_low", "lost_units", "lost_units_high"
    )
    lower_bound, lost_units, upper_bound = totals_df.first()
    assert lost_units == pytest.approx(
        lost_share * stockout_demand, abs=0.04 * stockout_demand
    )
    assert lower_bound <= lost_share * stockout_demand <= upper_bound
