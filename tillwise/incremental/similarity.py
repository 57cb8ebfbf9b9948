"""Incrementally maintain product similarities as new orders arrive.

The state stores counts. Cosine similarities are computed on read, because one new buyer of a best
seller would change them across the whole catalogue. As in :mod:`tillwise.operators.cooccurrence`,
the heaviest buyers are stored as a bitmask per product instead of a count per pair, so a walk-in
account does not make the state grow quadratically.
"""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr

from tillwise.concurrency import map_concurrently
from tillwise.operators import cooccurrence
from tillwise.operators.cooccurrence import cosine, heavy_group_bit
from tillwise.operators.joins import join_stored, join_summary
from tillwise.operators.recommend import product_cosine_similarity
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

PURCHASES_TABLE = "purchases"
BUYERS_TABLE = "product_buyers"
COMMON_TABLE = "common_light_buyers"

_HEAVY_BUYERS_NOTE = "heavy buyers"
_PAIR_COLUMNS = ["product_a", "product_b"]


def build_state(warehouse: Warehouse, purchases_df: DataFrame) -> None:
    """Replace the state with that of some distinct (customer_id, product_id) pairs."""
    with warehouse.transaction() as transaction:
        transaction.replace(PURCHASES_TABLE, purchases_df)
        stored_df = transaction.read(PURCHASES_TABLE)
        heavy_buyer_ids, *_ = cooccurrence.find_heavy_groups(stored_df, "customer_id")
        transaction.notes[_HEAVY_BUYERS_NOTE] = heavy_buyer_ids
        tables = {
            BUYERS_TABLE: _count_buyers(stored_df, heavy_buyer_ids),
            COMMON_TABLE: _count_common_buyers(
                stored_df.where(~col("customer_id").isin(heavy_buyer_ids))
            ),
        }
        map_concurrently(
            warehouse.spark,
            lambda name: transaction.replace(name, tables[name]),
            tables,
        )


def merge_purchases(warehouse: Warehouse, purchases_df: DataFrame) -> DataFrame:
    """Merge distinct purchases into the state and return product pairs that gained common buyers.

    Purchases already in the state are ignored, so the merge is idempotent.
    """
    purchases_df = materialize(purchases_df)
    customers_df = purchases_df.select("customer_id").distinct()
    with warehouse.transaction() as transaction:
        existing_df = join_summary(
            transaction.read(PURCHASES_TABLE), customers_df, "customer_id"
        )
        new_df = materialize(
            purchases_df.join(existing_df, ["customer_id", "product_id"], "left_anti")
        )
        product_stats_df = materialize(
            transaction.read(BUYERS_TABLE)
            .toDF("product_id", "old_buyers", "old_mask")
            .join(
                _count_buyers(new_df, transaction.notes[_HEAVY_BUYERS_NOTE]),
                "product_id",
                "full",
            )
            .fillna(0)
            .withColumn("buyers", expr("old_buyers + buyers"))
            .withColumn("mask", expr("old_mask | mask"))
        )
        updated_pairs_df = materialize(
            _compute_updated_pairs(
                existing_df, new_df, transaction.read(COMMON_TABLE), product_stats_df
            )
        )
        buyers_df = product_stats_df.where("buyers > old_buyers").select(
            "product_id", "buyers", "mask"
        )
        common_buyers_df = updated_pairs_df.where("common_buyers > 0").select(
            *_PAIR_COLUMNS, "common_buyers"
        )
        writes = [
            lambda: transaction.append(PURCHASES_TABLE, new_df),
            lambda: transaction.upsert(BUYERS_TABLE, buyers_df, ["product_id"]),
            lambda: transaction.upsert(COMMON_TABLE, common_buyers_df, _PAIR_COLUMNS),
        ]
        map_concurrently(warehouse.spark, call, writes)
    return updated_pairs_df.drop("common_buyers")


def read_similarities(warehouse: Warehouse) -> DataFrame:
    """Return the common buyer count and cosine similarity of each product pair that shares a buyer."""
    snapshot = warehouse.snapshot()
    heavy_purchases_df = snapshot.read(PURCHASES_TABLE).where(
        col("customer_id").isin(snapshot.notes[_HEAVY_BUYERS_NOTE])
    )
    common_buyers_df = (
        snapshot.read(COMMON_TABLE)
        .union(_count_common_buyers(heavy_purchases_df))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("common_buyers").alias("common_buyers"))
    )
    return _join_product_stats(common_buyers_df, snapshot.read(BUYERS_TABLE)).select(
        *common_buyers_df.columns,
        cosine("common_buyers", "buyers_a", "buyers_b").alias("similarity"),
    )


def _compute_updated_pairs(
    existing_df: DataFrame,
    new_df: DataFrame,
    stored_pairs_df: DataFrame,
    product_stats_df: DataFrame,
) -> DataFrame:
    """Return the product pairs affected by new purchases, with their updated counts.

    ``common_buyers`` is the count to store, which excludes heavy buyers.
    """
    deltas_df = cooccurrence.count_incremental_overlaps(
        existing_df, new_df, "customer_id", "product_id"
    )
    pairs_df = join_stored(
        deltas_df.toDF(*_PAIR_COLUMNS, "gained"), stored_pairs_df, _PAIR_COLUMNS
    )
    previous_count = expr(
        "coalesce(common_buyers, 0) + bit_count(old_mask_a & old_mask_b)"
    )
    return (
        _join_product_stats(pairs_df, product_stats_df)
        .withColumns(
            {
                "common_before": previous_count,
                "common_after": previous_count + col("gained"),
            }
        )
        .select(
            *_PAIR_COLUMNS,
            "common_before",
            "common_after",
            cosine("common_after", "buyers_a", "buyers_b").alias("similarity"),
            expr("common_after - bit_count(mask_a & mask_b) AS common_buyers"),
        )
    )


def _count_buyers(purchases_df: DataFrame, heavy_buyer_ids: list[int]) -> DataFrame:
    mask = bit_or(heavy_group_bit("customer_id", heavy_buyer_ids))
    return purchases_df.groupBy("product_id").agg(
        count("*").alias("buyers"), mask.alias("mask")
    )


def _count_common_buyers(purchases_df: DataFrame) -> DataFrame:
    return product_cosine_similarity(purchases_df).select(
        *_PAIR_COLUMNS, "common_buyers"
    )


def _join_product_stats(pairs_df: DataFrame, product_stats_df: DataFrame) -> DataFrame:
    for side in "ab":
        stat_columns = (f"{column}_{side}" for column in product_stats_df.columns[1:])
        pairs_df = pairs_df.join(
            product_stats_df.toDF(f"product_{side}", *stat_columns), f"product_{side}"
        )
    return pairs_df
