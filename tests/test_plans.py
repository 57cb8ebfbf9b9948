"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import configured, count_shuffled_rows, supplied
from tillwise.operators import baskets, inventory, payments
from tillwise.operators.joins import join_stored, join_summary
from tillwise.operators.sales import sales_lines
from tillwise.plans.registry import discover_jobs


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda job: get_executed_plan(
            discover_jobs()[job](spark, supplied("sf0.001"))
        )


@pytest.fixture
def splits_a_join(spark):
    """Yield a check for whether AQE splits a skewed join partition with auto-broadcast disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 40,
    }

    def uses_skew_join(df: DataFrame) -> bool:
        df.collect()
        return "skew=true" in get_executed_plan(df)

    with configured(spark, settings):
        yield uses_skew_join


def make_skewed_facts(spark, *columns: str) -> DataFrame:
    """Build a skewed fact table in which a third of the rows share the same ``key``."""
    skewed_df = spark.range(600_000, numPartitions=8).selectExpr(
        "*", "if(id % 3 = 0, 0, id % 500) key"
    )
    return skewed_df.selectExpr(*columns)


def test_scans_prune_unused_columns(plan):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan("customer_metrics"))) == {
        "customer_id:bigint,total:decimal(18,4)",
        "id:bigint,customer_id:bigint",
        "order_id:bigint,product_variant_id:bigint",
        "id:bigint,product_id:bigint",
        "id:bigint,category_id:bigint",
    }


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("forecast_bias", "LessThan(placed_at,2026-04-01T00:00)"),
        ("stock_cover_risk", "GreaterThanOrEqual(placed_at,2026-05-01T00:00)"),
        ("daily_sales", "EqualTo(channel,pos)"),
        ("export_snapshot_diff", "In(file_id"),
    ],
)
def test_filters_are_pushed_down(plan, job, pushed):
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan(job)))


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject(limit=10" in plan("loyal_customers")
    assert re.search("WindowGroupLimit .* Partial", plan("cold_start_recommendations"))


def test_product_pairs_are_counted_without_shuffling_them(plan):
    downstream_plan, kernel_node, _ = plan("product_cosine_similarity").partition(
        "MapInArrow"
    )
    assert kernel_node and "Exchange" not in downstream_plan


@pytest.mark.parametrize(
    "job",
    [
        "customer_recommendations",
        "recommender_holdout",
        "basket_complements",
        "loyal_lookalikes",
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(plan, job):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan(job))


def test_sales_lines_uses_skew_join_for_hot_product(spark, splits_a_join):
    lines_df = sales_lines(
        make_skewed_facts(
            spark,
            "id",
            "1 customer_id",
            "1 location_id",
            "'' channel",
            "now() placed_at",
        ),
        make_skewed_facts(
            spark,
            "id",
            "id order_id",
            "key product_variant_id",
            "id quantity",
            "0 line_total",
        ),
        spark.range(500).selectExpr("id", "id DIV 2 AS product_id"),
        spark.range(500).selectExpr("id", "'' AS name", "1 AS category_id"),
    )
    assert splits_a_join(lines_df.groupBy("product_id").sum("quantity"))


def test_order_baskets_use_skew_join_for_large_order(spark, splits_a_join):
    items_df = make_skewed_facts(
        spark, "key AS order_id", "hash(id) % 50 AS product_id"
    )
    lines_df = items_df.join(spark.range(500).toDF("order_id"), "order_id")
    assert splits_a_join(baskets.build_order_baskets(lines_df))


def test_join_summary_uses_skew_join_for_hot_key(spark, splits_a_join):
    facts_df = make_skewed_facts(spark, "key", "id")
    summary_df = facts_df.groupBy("key").count()
    assert not splits_a_join(facts_df.join(summary_df, "key"))
    assert splits_a_join(join_summary(facts_df, summary_df, "key"))


def test_join_stored_avoids_full_table_shuffle_without_auto_broadcast(spark):
    stored_df = spark.range(200_000).selectExpr(
        "id DIV 100 AS a", "id % 100 AS b", "id AS old"
    )
    ids = range(0, 300_000, 301)
    changes_df = spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id", "int(id DIV 100) AS a", "nullif(id % 100, 7) AS b"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = join_stored(changes_df, stored_df, ["a", "b"])
        assert count_shuffled_rows(joined_df) < 10_000
    assert sorted((row["id"], row["old"]) for row in joined_df.collect()) == [
        (n, n if n < 200_000 and n % 100 != 7 else None) for n in ids
    ]


def test_ledger_reconciliation_uses_skew_join_for_hot_product(spark, splits_a_join):
    key_exprs = ["key AS product_variant_id", "key % 2 AS location_id"]
    levels_df = make_skewed_facts(
        spark, *key_exprs, "1 AS quantity_on_hand", "id AS updated_at"
    )
    movements_df = make_skewed_facts(
        spark, *key_exprs, "id AS quantity", "id AS occurred_at"
    )
    assert splits_a_join(inventory.find_ledger_mismatches(levels_df, movements_df))


def test_settlements_use_skew_join_for_hot_order(spark, splits_a_join):
    orders_df = spark.range(500).selectExpr(
        "id", "timestamp_seconds(id) AS placed_at", "1 AS total"
    )
    payments_df = make_skewed_facts(
        spark, "key AS order_id", "timestamp_seconds(id) AS paid_at", "id AS amount"
    )
    assert splits_a_join(payments.settlements(orders_df, payments_df))
