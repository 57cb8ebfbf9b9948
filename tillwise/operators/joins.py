"""Join helpers that handle heavily skewed keys and reduce shuffling when one side is small."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillwise.sources.scratch import materialize

# Split-block Bloom filter: each key sets one bit in every word of one block, for a false positive
# rate of about 1%. The filter is broadcast, so it is capped at 64 MiB of words; past that cap the
# false positive rate rises.
BLOCK_WORDS = 8
KEYS_PER_BLOCK = 48
MAX_FILTER_BLOCKS = 2**20


def join_summary(
    facts: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with a table that was grouped or ranked by the join key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, and the
    summary would skip its shuffle because it is already partitioned by the key. Materializing it
    restores skew handling. It also gives Spark accurate size statistics, so a small summary can be
    broadcast without shuffling the fact table.
    """
    return facts.join(materialize(summary), on, how)


def join_stored(
    changes: DataFrame, target: DataFrame, on: str | list[str]
) -> DataFrame:
    """Left-join a batch of changes with the large target table they will be applied to.

    A left join cannot broadcast its left side and would shuffle the whole target. Pre-filtering the
    target with a Bloom filter only needs a scan, even when the changes are too large to broadcast.
    """
    changes = materialize(changes)
    join_keys = [on] if isinstance(on, str) else on
    return changes.join(
        _apply_bloom_filter(target, changes.select(join_keys)), on, "left"
    )


def aggregate_joined(
    joined: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` directly after a join on some of those keys.

    A plain ``groupBy`` reuses the join's partitioning, so Spark splits skewed partitions only if
    the session forces skew join optimization. Grouping by a struct avoids that reuse and shuffles
    the partial aggregates instead.
    """
    if (
        joined.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    ):
        return joined.groupBy(*keys).agg(*aggregates)
    grouped = joined.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", *grouped.columns[1:])


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows with a key in ``keys_df``, plus the Bloom filter's false positives."""
    num_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    # Equal values produce the same hash only if they have the same type.
    common_schema = df.select(keys_df.columns).union(keys_df).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    ).alias("_code")
    block_index = pmod(F.hash("_code"), lit(num_blocks))
    bit_masks = {
        f"_word{i}": expr(f"shiftleft(1L, int(shiftright(_code, {6 * i}) & 63))")
        for i in range(BLOCK_WORDS)
    }
    # Skip map-side aggregation: a block's keys are scattered, and a key is far smaller than a block.
    bloom_filter = (
        keys_df.select(key_hash)
        .withColumn("_block", block_index)
        .repartition("_block")
        .groupBy("_block")
        .agg(*(bit_or(mask).alias(word) for word, mask in bit_masks.items()))
    )
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    might_contain = reduce(and_, bit_checks, block_index == col("_block"))
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_code")
    )
