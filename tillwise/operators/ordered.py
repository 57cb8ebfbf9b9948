"""Running aggregates and exact quantiles over groups too large for one task.

A window function sends each entire group to one task. To avoid skew, hot groups are first
range-partitioned into evenly sized slices. The window runs within each slice and is then combined
with the aggregate of the preceding slices, joined from a table with one row per slice.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillwise.operators.joins import join_summary
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

# A group is hot if it fills an average shuffle partition and has at least this many rows.
MIN_HOT_ROWS = 50_000

SLICE_COLUMN = "_slice"

_UNSLICED = -1
_SAMPLES_PER_HOT_GROUP = 100
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a + b, a, b),
    "min": least,
    "max": greatest,
}


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the :data:`SLICE_COLUMN` column required by :func:`add_running_aggregate`.

    Hot groups are detected by sampling. The sample only determines which rows incur the cost of
    range partitioning and never affects the result.
    """
    group_hash = xxhash64(lit(0), *keys)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_rate = min(1.0, _SAMPLES_PER_HOT_GROUP / MIN_HOT_ROWS)
    observation = Observation()
    largest_groups = (
        df.sample(sample_rate, seed=0)
        .groupBy(group_hash)
        .count()
        .observe(observation, F.sum("count").alias("rows"))
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    rows_per_partition = (
        observation.get["rows"] / num_partitions if largest_groups else 0
    )
    hot_keys = [
        key
        for key, count in largest_groups
        if count >= max(MIN_HOT_ROWS * sample_rate, rows_per_partition)
    ]
    unsliced_df = df.withColumn(SLICE_COLUMN, lit(_UNSLICED))
    if not hot_keys:
        return unsliced_df
    hot_df = df.where(group_hash.isin(hot_keys)).repartitionByRange(
        num_partitions, *keys, *order_by
    )
    sliced_df = materialize(hot_df.withColumn(SLICE_COLUMN, spark_partition_id()))
    return unsliced_df.where(~group_hash.isin(hot_keys)).unionByName(sliced_df)


def add_running_aggregate(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    aggregate: str,
    value: Column,
    inclusive: bool = True,
    backward: bool = False,
) -> DataFrame:
    """Add column ``name`` with the running ``sum``, ``min`` or ``max`` of ``value`` per group.

    ``inclusive`` includes the current row, and ``backward`` reverses the sort order.
    """
    direction = desc if backward else asc

    def accumulate(
        column: Column,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
        frame_end: int,
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, sort_by))
        return call_function(aggregate, column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    # The carry-over table has fewer than two rows per shuffle partition, so it is safe to broadcast.
    # Using a struct as the join key makes the join null-safe.
    join_key = struct(*keys, SLICE_COLUMN).alias("_place")
    carry_over_df = (
        sliced_df.where(col(SLICE_COLUMN) != _UNSLICED)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(call_function(aggregate, value).alias("_part"))
        .select(
            join_key,
            accumulate(col("_part"), keys, [SLICE_COLUMN], -1).alias("_carried"),
        )
    )
    return (
        sliced_df.withColumn(
            name,
            accumulate(value, [*keys, SLICE_COLUMN], order_by, 0 if inclusive else -1),
        )
        .select("*", join_key)
        .join(broadcast(carry_over_df), "_place", "left")
        .withColumn(name, _MERGE_FUNCTIONS[aggregate](col(name), col("_carried")))
        .drop("_place", "_carried")
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, str]
) -> DataFrame:
    """Compute linearly interpolated quantiles of a decimal column, per group with non-null values.

    ``quantiles`` maps each output column to its probability, such as ``{"median": "0.5"}``. Only
    distinct values are sorted, and no task ever holds a whole group.
    """
    non_null_df = df.where(col(column).isNotNull())
    histogram = materialize(
        non_null_df.groupBy(*keys, column).agg(F.count("*").alias("copies"))
    )
    cumulative_df = add_running_aggregate(
        slice_hot_groups(histogram, keys, [column]),
        keys,
        [column],
        "through",
        "sum",
        col("copies"),
    )
    rank_structs = []
    for name, probability in quantiles.items():
        rank = (F.sum("copies") - 1) * lit(Decimal(probability))
        lower_rank = floor(rank).cast("long").alias("below")
        rank_structs.append(
            struct(lower_rank, (rank % 1).alias("fraction")).alias(name)
        )
    target_ranks = histogram.groupBy(*keys).agg(struct(*rank_structs).alias("wanted"))
    if keys:
        cumulative_df = join_summary(cumulative_df, target_ranks, list(keys))
    else:
        cumulative_df = cumulative_df.withColumn("wanted", target_ranks.scalar())

    def contains_rank(name: str, offset: int) -> str:
        return (
            f"wanted.{name}.below + {offset} BETWEEN through - copies AND through - 1"
        )

    def interpolate(name: str) -> Column:
        low, high = (
            f"max(if({contains_rank(name, offset)}, {column}, NULL))"
            for offset in (0, 1)
        )
        delta = f"coalesce({high} - {low}, 0)"
        return expr(f"{low} + max(wanted.{name}.fraction) * {delta}").alias(name)

    return (
        cumulative_df.where(
            " OR ".join(
                contains_rank(name, offset) for name in quantiles for offset in (0, 1)
            )
        )
        .groupBy(*keys)
        .agg(*map(interpolate, quantiles))
        .dropna(subset=list(quantiles))
    )
