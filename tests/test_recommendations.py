import math
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    configured,
    connect_duckdb,
    rows,
    count_shuffled_rows,
    supplied,
)
from tillwise.incremental import similarity
from tillwise.operators import baskets, cooccurrence, kernels, recommend
from tillwise.plans import recommendations as jobs
from tillwise.plans.shop import Shop
from tillwise.plans.statements import build_job_sql
from tillwise.sources.scratch import create_literal_df, materialize
from tillwise.sources.warehouse import Warehouse


def matrix_to_pairs(spark, matrix: np.ndarray):
    return create_literal_df(
        spark, np.argwhere(matrix).tolist(), "customer_id long, product_id long"
    )


def purchases(seed: int, num_heavy_buyers: int) -> np.ndarray:
    """Generate a sparse customer-product matrix where heavy buyers buy about half the catalogue."""
    rng = np.random.default_rng(seed)
    density = np.where(np.arange(50) < num_heavy_buyers, 0.55, 0.025)
    return (rng.random((50, 70)) < density[:, None]).astype(int)


def test_interactions_span_orders_and_roll_up_variants(spark, miniature):
    assert rows(jobs.interaction_shape(spark, miniature)) == [(6, 3, 4, 0.5)]
    similarities_df = jobs.product_cosine_similarity(spark, miniature)
    assert_same_rows(
        rows(similarities_df, "product_a", "product_b", "similarity"),
        [(10, 11, 1.0), (10, 12, math.sqrt(0.5)), (11, 12, math.sqrt(0.5))],
    )


def test_ambiguous_name_warns_picks_most_bought_and_pads_with_zero_scores(
    spark, miniature
):
    with pytest.warns(
        recommend.AmbiguousNameWarning, match="2 sold products are named 'Jib'"
    ):
        recommendations_df = jobs.recommend_by_name(spark, miniature, "Jib", n=4)
    assert_same_rows(
        rows(recommendations_df),
        [
            (1, "Jib", 11, True, 10, "Line", 1.0),
            (2, "Jib", 11, True, 12, "Outboard", math.sqrt(0.5)),
            (3, "Jib", 11, True, 13, "Jib", 0.0),
        ],
    )


def test_similar_products_for_subset_match_full_catalogue_results(spark, awkward):
    pairs_df = materialize(jobs.customer_product_pairs(spark, awkward))
    products_df = Shop(spark, awkward).products
    selected_ids = [1, 75, 85]
    full_df = recommend.similar_products(pairs_df, products_df, n=60)
    expected = [row for row in rows(full_df) if row[0] in selected_ids]
    assert {row[0] for row in expected} == {1, 75}
    assert (
        rows(recommend.similar_products(pairs_df, products_df, selected_ids, n=60))
        == expected
    )


@pytest.mark.parametrize("name", ["Unsold", "jib"])
def test_unsold_or_unknown_product_name_raises(spark, miniature, name):
    with pytest.raises(recommend.UnknownProductError, match=name):
        jobs.recommend_by_name(spark, miniature, name)


@pytest.mark.parametrize("heavy", [0, 1, 4, 14])
def test_neighbours_match_dense_reference_for_any_heavy_buyer_count(
    spark, monkeypatch, heavy
):
    monkeypatch.setattr(cooccurrence, "HEAVY_GROUP_ITEMS", 15)
    monkeypatch.setattr(cooccurrence, "MAX_TILE_PAIRS", 200)
    monkeypatch.setattr(cooccurrence, "POPULAR_ITEM_GROUPS", 2)
    monkeypatch.setattr(cooccurrence, "MAX_TASKS", 4)
    monkeypatch.setattr(cooccurrence, "MAX_MASKS", 40)
    matrix = purchases(heavy, heavy)
    overlaps = (matrix.T @ matrix).tolist()
    expected = []
    for a, counts in enumerate(overlaps):
        candidates = [b for b, count in enumerate(counts) if count and b != a]
        candidates.sort(key=lambda b: (-Fraction(counts[b] ** 2, overlaps[b][b]), b))
        for rank, b in enumerate(candidates[:5], 1):
            expected.append(
                (a, rank, b, counts[b] / math.sqrt(counts[a] * overlaps[b][b]))
            )
    assert_same_rows(
        rows(recommend.neighbours(matrix_to_pairs(spark, matrix))), expected
    )


def test_counts_match_dense_reference_when_small_blocks_share_tasks(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "MAX_TILE_PAIRS", 200)
    monkeypatch.setattr(cooccurrence, "MAX_BLOCK_ROWS", 20)
    monkeypatch.setattr(cooccurrence, "MAX_TASKS", 4)
    matrix = purchases(4, 4)
    overlaps = np.triu(matrix.T @ matrix, 1)
    actual_df = recommend.product_cosine_similarity(matrix_to_pairs(spark, matrix))
    expected = [(a, b, overlaps[a, b]) for a, b in np.argwhere(overlaps)]
    assert rows(actual_df, "product_a", "product_b", "common_buyers") == expected


def test_full_catalogue_buyer_does_not_cause_pair_explosion(spark):
    """Enumerating this buyer's 200,000 products pairwise would generate 20 billion pairs."""
    heavy_buyer_df = spark.range(200_000).selectExpr(
        "0L AS customer_id", "id AS product_id"
    )
    regular_buyers_df = spark.range(6).selectExpr("1 + id DIV 2", "500 + id % 2")
    pairs_df = heavy_buyer_df.union(regular_buyers_df)
    neighbours_df = recommend.neighbours(pairs_df, 2).where("product_id IN (0, 500)")
    assert rows(neighbours_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (500, 1, 501, 1.0),
        (500, 2, 0, 0.5),
    ]
    similarities_df = recommend.product_cosine_similarity(pairs_df, min_common=2)
    assert rows(similarities_df) == [(500, 501, 4, 4, 4, 1.0)]


def test_fifty_full_catalogue_buyers_do_not_cause_pair_explosion(spark):
    """Enumerating these buyers' 20,000 products pairwise would generate 10 billion pairs."""
    heavy_buyers_df = spark.range(10**6).selectExpr(
        "-1 - id % 50 AS customer_id", "id DIV 50 AS product_id"
    )
    regular_buyers_df = spark.range(300).selectExpr("id DIV 2", "500 + id % 2")
    neighbours_df = recommend.neighbours(
        heavy_buyers_df.union(regular_buyers_df), 2
    ).where("product_id IN (0, 500)")
    assert rows(neighbours_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (500, 1, 501, 1.0),
        (500, 2, 0, 0.5),
    ]


def test_tiles_in_same_task_are_counted_sequentially(monkeypatch):
    pair_counts = []

    def record_pair_count(items, codes, counts, selection) -> pa.Table:
        pair_counts.append(len(codes))
        return pa.table({})

    monkeypatch.setattr(kernels, "_selected", record_pair_count)
    item_lists = [
        [{"item": 10 * n + k, "support": 9, "mask": 0} for k in range(10)]
        for n in range(9)
    ]
    tile_ids = sorted([*range(8)] * 3)
    tile_rows = [
        dict(tile=n, diagonal=False, a=item_lists[8], b=item_lists[n], copies=1)
        for n in tile_ids
    ]
    list(
        kernels.count_tiles(
            pa.Table.from_pylist(tile_rows).to_batches(5), kernels.PairSelection(), 0
        )
    )
    assert pair_counts == [100] * 8


def test_hot_product_pair_is_pre_aggregated_before_tile_counting(spark):
    pairs_df = spark.range(600_000).selectExpr(
        "id DIV 2 AS customer_id", "id % 2 AS product_id"
    )
    similarities_df = recommend.product_cosine_similarity(pairs_df)
    assert rows(similarities_df) == [(0, 1, 300_000, 300_000, 300_000, 1.0)]
    plan = similarities_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[block_a.*partial_count", plan)


def test_tile_counts_are_independent_of_buffer_size():
    def make_items(*ids: int) -> list[dict]:
        return [{"item": item, "support": 9, "mask": 0} for item in ids]

    tile_rows = [([1, 2], [7, 8], 1), ([2], [8], 5), ([3, 2], [8], 1), ([2], [8, 7], 2)]
    batches = [
        pa.RecordBatch.from_pylist(
            [dict(diagonal=False, a=make_items(*a), b=make_items(*b), copies=copies)]
        )
        for a, b, copies in tile_rows
    ]
    for buffer_size in (0, 100):
        [counts] = kernels.count_tile(batches, kernels.PairSelection(), buffer_size)
        actual = {
            (row["item_a"], row["item_b"]): row["shared"] for row in counts.to_pylist()
        }
        assert actual == {(1, 7): 1, (1, 8): 1, (2, 7): 3, (2, 8): 9, (3, 8): 1}


def test_approx_similarity_is_exact_for_products_with_few_buyers(spark):
    data_dir = supplied("sf0.1")
    exact_pairs = connect_duckdb(data_dir).sql(
        build_job_sql("product_cosine_similarity")
    )
    similar_pairs = exact_pairs.filter(
        "least(buyers_a, buyers_b) >= 5 AND similarity >= 0.25"
    )
    expected = sorted(similar_pairs.select("* EXCLUDE (common_buyers)").fetchall())
    assert rows(jobs.approx_similar_products(spark, data_dir)) == expected


def test_similar_popular_products_are_found_with_exact_scores(spark):
    """Each product's buyers are a range of customer IDs up to thousands of times the signature size."""
    ranges = [
        (9_000 * n, 9_000 * n + size)
        for n, size in enumerate([160_000, 10_000, 60_000] * 5)
    ]
    ranges_df = create_literal_df(
        spark, [(n, *r) for n, r in enumerate(ranges)], "p long, a int, b int"
    )
    pairs_df = ranges_df.selectExpr(
        "explode(sequence(a, b - 1L)) AS customer_id", "p AS product_id"
    )
    exact_scores = {
        (p, q): max(0, min(b, d) - max(a, c)) / math.sqrt((b - a) * (d - c))
        for (p, (a, b)), (q, (c, d)) in combinations(enumerate(ranges), 2)
    }
    actual = {
        row[:2]: row[-1]
        for row in rows(recommend.find_strongly_similar_products(pairs_df))
    }
    assert actual == pytest.approx(
        {pair: cosine for pair, cosine in exact_scores.items() if cosine >= 0.25}
    )


def test_signature_sampling_reduces_pair_count_for_popular_products(spark):
    """Each of the 100 products has 2,000 buyers, and each buyer purchased ten products."""
    members_df = spark.range(200_000).selectExpr(
        "id DIV 10 group", "id % 100 item", "2000 support"
    )
    exact_pair_count, sampled_pair_count = (
        cooccurrence.find_heavy_groups(df, "group", limit=0)[1]
        for df in (members_df, cooccurrence.sample_signatures(members_df))
    )
    assert sampled_pair_count < exact_pair_count / 20


def test_pairs_exactly_at_similarity_threshold_are_included(spark, monkeypatch):
    """Paired products have 400 or 8 buyers each and share a quarter, including one heavy buyer."""
    monkeypatch.setattr(cooccurrence, "HEAVY_GROUP_ITEMS", 15)
    interactions = [(-1, product) for product in range(400)]
    for pair_index in range(200):
        num_buyers = 400 if pair_index % 2 else 8
        for side, first_id in enumerate(
            (1000 * pair_index, 1000 * pair_index + num_buyers * 3 // 4)
        ):
            interactions += [
                (first_id + n, 2 * pair_index + side) for n in range(num_buyers - 1)
            ]
    pairs_df = materialize(
        create_literal_df(spark, interactions, "customer_id long, product_id long")
    )
    actual = rows(
        recommend.find_strongly_similar_products(pairs_df),
        "product_a",
        "product_b",
        "similarity",
    )
    assert actual == [(a, a + 1, 0.25) for a in range(0, 400, 2)]


def test_candidate_verification_does_not_shuffle_buyers_per_pair(spark):
    """Nearly all 1,770 product pairs are candidates, with about 100 buyers per product."""
    matrix = (np.random.default_rng(5).random((500, 60)) < 0.2).astype(int)
    overlaps = (matrix.T @ matrix).tolist()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        similar_df = recommend.find_strongly_similar_products(
            matrix_to_pairs(spark, matrix)
        )
        assert count_shuffled_rows(similar_df) < 6 * matrix.sum()
    assert rows(similar_df, "product_a", "product_b", "common_buyers") == [
        (a, b, overlaps[a][b])
        for a, b in combinations(range(60), 2)
        if 16 * overlaps[a][b] ** 2 >= overlaps[a][a] * overlaps[b][b]
    ]


def test_block_count_grows_only_when_input_exceeds_block_capacity(spark):
    cores = spark.sparkContext.defaultParallelism
    blocks_small, blocks_medium, blocks_large = (
        cooccurrence._choose_block_count(spark.range(size * cores), 40 * size * cores)
        for size in (20_000, 200_000, 20_000_000)
    )
    assert blocks_small == blocks_medium < blocks_large


@pytest.mark.parametrize("signature_size", [None, 64])
def test_large_tile_is_counted_in_slices(monkeypatch, signature_size):
    monkeypatch.setattr(kernels, "SLICE_PAIRS", 200)
    items = [
        {"item": item, "support": 4, "mask": 0, "signed": True} for item in range(40)
    ]
    batch = pa.RecordBatch.from_pylist(
        [dict(diagonal=True, a=items, b=items, copies=copies) for copies in (1, 3)]
    )
    selection = kernels.PairSelection(signature_size=signature_size)
    slices = [part.to_pylist() for part in kernels.count_tile([batch], selection, 0)]
    actual = [
        (row["item_a"], row["item_b"], row["shared"]) for part in slices for row in part
    ]
    assert max(map(len, slices)) <= 200
    assert sorted(actual) == [(a, b, 4) for a, b in combinations(range(40), 2)]


def test_slicing_a_tile_does_not_return_extra_neighbours(monkeypatch):
    items = [{"item": item, "support": item + 1, "mask": 0} for item in range(80)]
    batch = pa.RecordBatch.from_pylist(
        [dict(diagonal=False, a=items[:40], b=items[40:], copies=1)]
    )
    monkeypatch.setattr(kernels, "SLICE_PAIRS", 100)
    slices = kernels.count_tile([batch], kernels.PairSelection(nearest=2), 0)
    actual = sorted(
        (row["item_a"], row["item_b"]) for part in slices for row in part.to_pylist()
    )
    assert actual == [
        (a, b) for a in range(40) for b in range(40, 80) if a < 2 or b < 42
    ]


def test_repeated_large_basket_yields_only_itemsets_up_to_max_size(spark):
    lines_df = spark.range(10 * 14).selectExpr(
        "id DIV 14 AS order_id", "id % 14 AS product_id"
    )
    expected = [
        (list(ids), n, 10) for n in (2, 3, 4) for ids in combinations(range(14), n)
    ]
    assert rows(baskets.find_frequent_bundles(lines_df)) == sorted(expected)


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "HEAVY_GROUP_ITEMS", 15)
    initial_matrix = purchases(1, 2)
    new_matrix = purchases(2, 3)
    warehouse = Warehouse(spark, str(tmp_path))
    similarity.build_state(warehouse, matrix_to_pairs(spark, initial_matrix))
    assert not similarity.merge_purchases(
        warehouse, matrix_to_pairs(spark, new_matrix)
    ).isEmpty()
    assert similarity.merge_purchases(
        warehouse, matrix_to_pairs(spark, new_matrix)
    ).isEmpty()
    rebuilt_df = recommend.product_cosine_similarity(
        matrix_to_pairs(spark, initial_matrix | new_matrix)
    )
    stored_df = similarity.read_similarities(warehouse)
    assert_same_rows(rows(stored_df), rows(rebuilt_df, *stored_df.columns))


def make_sequential_neighbors(spark, num_products: int):
    """Assign each product the next five IDs as neighbours, with decreasing similarity."""
    return spark.range(5 * num_products).selectExpr(
        "id DIV 5 AS product_id",
        "id DIV 5 + id % 5 + 1 AS similar_id",
        "pow(0.5, id % 5) AS similarity",
    )


def test_scoring_does_not_shuffle_candidates(spark):
    pairs_df = spark.range(10_000).selectExpr(
        "id DIV 10 AS customer_id", "id % 20 * 10 AS product_id"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        recommendations_df = recommend.customer_recommendations(
            pairs_df, make_sequential_neighbors(spark, 200)
        )
        assert count_shuffled_rows(recommendations_df) <= 2 * 10_000 + 200


def test_scoring_partitions_scale_with_purchases_and_split_heavy_buyer(
    spark, monkeypatch
):
    monkeypatch.setattr(recommend, "PURCHASES_PER_TASK", 10)
    pairs_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS customer_id", "id product_id"
    )
    recommendations_df = recommend.customer_recommendations(
        pairs_df, make_sequential_neighbors(spark, 6_000)
    )
    plan = recommendations_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer_id#\w+, 600\)", plan)
    assert re.search(r"hashpartitioning\(customer_id#\w+, similar_id#", plan)


@pytest.mark.parametrize("wide_from", [1_000, 2, 0])
def test_recommendations_handle_nulls_duplicates_and_missing_neighbours(
    spark, monkeypatch, wide_from
):
    monkeypatch.setattr(cooccurrence, "HEAVY_GROUP_ITEMS", wide_from)
    interactions = [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 2),
        (1, None),
        (2, 9),
        (3, 1),
        (None, 0),
        (None, 1),
    ]
    pairs_df = create_literal_df(
        spark, interactions, "customer_id long, product_id long"
    )
    neighbours_df = make_sequential_neighbors(spark, 2)
    assert rows(recommend.customer_recommendations(pairs_df, neighbours_df, 2)) == [
        (None, 1, 2, 1.5),
        (None, 2, 1, 1.0),
        (1, 1, 3, 1.0),
        (1, 2, 4, 0.5),
        (3, 1, 2, 1.0),
        (3, 2, 3, 0.5),
    ]
    assert recommend.customer_recommendations(
        pairs_df.limit(0), neighbours_df
    ).isEmpty()
    assert recommend.customer_recommendations(
        pairs_df, neighbours_df.limit(0)
    ).isEmpty()


@pytest.mark.parametrize(("most_in_a_row", "joined"), [(3, False), (2, True)])
def test_self_join_is_used_only_for_buyers_over_array_size_limit(
    spark, monkeypatch, most_in_a_row, joined
):
    """On both code paths, null customers form no pairs and duplicate purchases count twice."""
    monkeypatch.setattr(cooccurrence, "MAX_GATHERED_ITEMS", most_in_a_row)
    interactions = [
        (1, 1),
        (1, 2),
        (1, None),
        (2, 2),
        (2, 3),
        (2, 3),
        (None, 1),
        (None, 3),
    ]
    pairs_df = create_literal_df(
        spark, interactions, "customer_id long, product_id long"
    )
    overlaps_df = cooccurrence.count_overlaps(pairs_df, "customer_id", "product_id")
    plan = overlaps_df._jdf.queryExecution().executedPlan().toString()
    assert ("Join [group" in plan) == joined
    assert rows(overlaps_df) == [(1, 2, 2, 2, 1), (2, 3, 2, 3, 2)]
