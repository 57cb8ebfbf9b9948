"""Stateful aggregation that keeps a small table of running totals per key in Spark's state store.

Spark's built-in streaming aggregation emits only the new value of each updated group. Correcting a
result often also requires the old value, or the other groups of the same customer or product.
"""

import operator
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, when, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MERGE_FUNCTIONS = {"sum": operator.add, "min": min, "max": max}


def pre_aggregate(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Compute a partial ``sum``, ``min`` or ``max`` of columns by ``keys`` within each Arrow batch.

    This needs no state or shuffle, and reduces a hot key to one row per batch of 10,000 rows.
    """

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(keys, use_threads=False)
            aggregated = grouped.aggregate(list(aggregates.items()))
            yield from aggregated.rename_columns(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    projected_df = df.select(*keys, *aggregates)
    return projected_df.mapInArrow(aggregate_batches, projected_df.schema)


def aggregate_with_state(
    stream: DataFrame,
    key: str,
    subkey_cols: Sequence[str],
    num_buckets: int | None = None,
    **aggregates: str
) -> DataFrame:
    """Aggregate non-null columns by ``key`` and ``subkey_cols``. Each key must have few subkeys.

    Each micro-batch emits all entries for the keys it contains, with a ``status``: ``kept`` if the
    entry is unchanged, otherwise ``new``, plus an ``old`` row with its previous value, if any.

    Spark calls Python once per state row, which costs far more than aggregating one key. With
    ``num_buckets``, keys are hashed into that many state rows; it must not change across restarts.
    """
    partial_df = pre_aggregate(stream, [key, *subkey_cols], **aggregates)
    output_schema = StructType(
        [*partial_df.schema, StructField("status", StringType())]
    )
    merge_funcs = [_MERGE_FUNCTIONS[func_name] for func_name in aggregates.values()]
    subkey_slice = slice(1, 1 + len(subkey_cols))
    value_slice = slice(1 + len(subkey_cols), len(partial_df.columns))

    def update_state(
        group: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        group_key = None if pd.isna(group[0]) else group[0]
        # Each key's state is pickled separately, so only the keys in this batch are deserialized.
        pickled_states = {}
        updated_states = {}
        output_rows = []
        if state.exists:
            pickled_states = (
                pickle.loads(state.get[0]) if num_buckets else {group_key: state.get[0]}
            )
        for pdf in pdfs:
            for row in pdf.to_numpy(object).tolist():
                key_value = None if group_key is None else row[0]
                subkey = tuple(row[subkey_slice])
                values = row[value_slice]
                if key_value not in updated_states:
                    before = (
                        pickle.loads(pickled_states[key_value])
                        if key_value in pickled_states
                        else {}
                    )
                    updated_states[key_value] = before, dict(before)
                _, after = updated_states[key_value]
                if subkey in after:
                    values = list(
                        map(operator.call, merge_funcs, after[subkey], values)
                    )
                after[subkey] = values
        for key_value, (before, after) in updated_states.items():
            output_rows += _build_change_rows(key_value, before, after)
            pickled_states[key_value] = pickle.dumps(after)
        state.update(
            (
                (
                    pickle.dumps(pickled_states)
                    if num_buckets
                    else pickled_states[group_key]
                ),
            )
        )
        yield pd.DataFrame(output_rows, columns=output_schema.names)

    if num_buckets:
        # Null keys get their own bucket; otherwise pandas would coerce the other IDs to floats.
        bucket = when(isnotnull(key), pmod(xxhash64(key), lit(num_buckets)))
        grouped = partial_df.withColumn("_bucket", bucket).groupBy("_bucket")
    else:
        grouped = partial_df.groupBy(key)
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        "entries binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _build_change_rows(key_value, before: dict, after: dict) -> list[tuple]:
    rows = [
        (key_value, *k, *v, "kept" if before.get(k) == v else "new")
        for k, v in after.items()
    ]
    return rows + [
        (key_value, *k, *v, "old") for k, v in before.items() if after[k] != v
    ]
