"""Tests for the skew-handling operators that spread a hot key across multiple tasks."""

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, size, year

from tests.support import assert_same_rows, configured, rows
from tillwise.operators import components, lists, ordered, reporting
from tillwise.sources.scratch import create_literal_df


def test_skewed_group_is_split_into_balanced_slices(spark):
    events_df = spark.range(240_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    sliced_df = ordered.slice_hot_groups(events_df, ["key"], ["id"])
    sizes_df = sliced_df.groupBy("key", ordered.SLICE_COLUMN).count()
    max_slice_rows, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == 240_000 and max_slice_rows < 20_000


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(
    ("aggregate", "combine", "backward"),
    [("sum", int.__add__, False), ("min", min, True), ("max", max, False)],
)
def test_running_aggregates_carry_across_slices(
    spark, monkeypatch, aggregate, combine, backward, inclusive
):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 5)
    rng = random.Random(3)
    data = [
        (rng.choice("aaaaabbbcd"), step, rng.randint(-50, 50)) for step in range(200)
    ]
    expected = []
    for key in "abcd":
        group = [row for row in data if row[0] == key][:: -1 if backward else 1]
        totals = list(accumulate((value for _, _, value in group), combine))
        expected += [
            (*row, total)
            for row, total in zip(group, [None] * (not inclusive) + totals)
        ]
    df = create_literal_df(spark, data, "key string, step int, value bigint").replace(
        "a", None
    )
    sliced_df = ordered.slice_hot_groups(df, ["key"], ["step"])
    result_df = ordered.add_running_aggregate(
        sliced_df,
        ["key"],
        ["step"],
        "total",
        aggregate,
        col("value"),
        inclusive,
        backward,
    )
    actual = rows(result_df.fillna("a"), "key", "step", "value", "total")
    assert actual == sorted(expected, key=lambda row: row[:2])


@pytest.mark.parametrize("values", [[5], [1, 2], [3] * 70 + list(range(-40, 61))])
def test_exact_quantiles_match_numpy(spark, monkeypatch, values):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 5)
    df = create_literal_df(
        spark, [(value,) for value in [*values, None]], "value decimal(18,4)"
    )
    probabilities = {"low": "0", "quarter": "0.25", "most": "0.99", "high": "1"}
    actual = ordered.compute_exact_quantiles(df, [], "value", probabilities).first()
    assert list(map(float, actual)) == pytest.approx(
        np.quantile(values, [0, 0.25, 0.99, 1])
    )


def test_connected_components_resolves_long_chain_and_hub_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    chain = random.Random(4).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((450, leaf) for leaf in range(400, 500)),
        (600, 600),
    ]
    nodes_df = create_literal_df(
        spark, [(n,) for n in [*chain, *range(400, 500), 600, 601]], "id bigint"
    )
    edges_df = create_literal_df(spark, edges, "a bigint, b bigint")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        components_df = components.connected_components(nodes_df, edges_df)
    assert rows(components_df) == [
        *((node, -100, 300) for node in range(-100, 200)),
        *((node, 400, 100) for node in range(400, 500)),
        (600, 600, 1),
        (601, 601, 1),
    ]


def test_paged_lists_have_bounded_size_and_concatenate_in_order(spark):
    ids_df = spark.range(-70_000, 70_000).selectExpr("1 AS key", "-id AS id")
    pages_df = lists.collect_paged_lists(ids_df, ["key"], "id", "ids")
    assert pages_df.agg(F.max(size("ids"))).first()[0] <= 2**lists.PAGE_BITS
    sorted_ids = lists.collect_sorted_lists(ids_df, ["key"], "id", "ids").first()["ids"]
    assert sorted_ids == list(range(-69_999, 70_001))


def test_sales_cube_scales_partitions_with_line_count_and_is_exact_with_hot_keys(
    spark, monkeypatch
):
    """One order has a third of the lines, and its customer has a quarter of the other orders."""
    monkeypatch.setattr(reporting, "LINES_PER_TASK", 100)
    monkeypatch.setattr(reporting, "HOT_SHARE", 0.1)
    items_df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id DIV 5) AS order_id"
    )
    lines_df = items_df.selectExpr(
        "order_id",
        "if(order_id % 4 = 0, 0, order_id % 97) AS customer_id",
        "make_date(int(2020 + order_id % 3), 1, 1) AS sale_month",
        "if(order_id % 5 = 0, 'pos', 'ecommerce') AS channel",
        "id % 7 AS category_id",
        "int(id % 4) AS quantity",
        "cast(id AS decimal(18,4)) AS line_total",
    )
    expected_df = lines_df.cube(year("sale_month"), "channel", "category_id").agg(
        *map(F.sum, ["quantity", "line_total"]),
        *map(count_distinct, ["order_id", "customer_id"]),
    )
    cube_df = reporting.sales_cube(lines_df)
    assert_same_rows(rows(cube_df), rows(expected_df))
    plan = cube_df._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    assert partition_counts and min(map(int, partition_counts)) >= 30
