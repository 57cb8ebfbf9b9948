"""Distributed prefix sums over a whole table or large groups, avoiding single-partition windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull

from tillwise.sources.scratch import materialize


def with_exclusive_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column per entry in ``values`` with its sum over preceding rows with the same ``keys``.

    Rows are range-partitioned evenly, summed within each partition, and offset by the totals of the
    preceding partitions. Nulls are treated as regular keys and sort first; ties in ``order_by`` are
    broken arbitrarily. ``df`` is read twice, so it should be cheap to compute or materialized.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumns(values)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))

    def exclusive_sums(
        partition_cols: Sequence[Column | str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: zeroifnull(F.sum(name).over(window)) for name in values}

    # Only one group can span each partition boundary, so there is at most one offset row per
    # shuffle partition. Using a struct as the join key makes the join null-safe.
    join_key = struct(*keys, "_range")
    partition_offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in values))
        .withColumns(exclusive_sums(keys, ["_range"]))
        .where(" OR ".join(f"{name} != 0" for name in values))
        .select(join_key.alias("_place"), struct(*values).alias("_carried"))
    )
    return (
        partitioned.withColumns(
            {**exclusive_sums([*keys, "_range"], order_by), "_place": join_key}
        )
        .join(broadcast(partition_offsets), "_place", "left")
        .withColumns(
            {name: col(name) + zeroifnull(f"_carried.{name}") for name in values}
        )
        .drop("_place", "_carried", "_range")
    )
