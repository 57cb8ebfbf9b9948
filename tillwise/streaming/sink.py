"""Streaming sinks that apply each micro-batch to warehouse tables exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import get_shuffle_partitions
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import short_lived_scratch
from tillwise.sources.warehouse import Transaction, Warehouse

# The overhead of one Python UDF call is roughly the cost of aggregating this many rows in Python.
ROWS_PER_BUCKET = 1_000

# Buckets are hash-partitioned, and each partition needs about this many to avoid skew.
MIN_BUCKETS_PER_PARTITION = 64


def state_buckets(warehouse: Warehouse, name: str, history: DataFrame) -> int | None:
    """Return the number of state buckets for the stream ``name``.

    The count is derived from the size of ``history`` on the first start and stored in the warehouse
    for restarts. Returns ``None`` for a stream that was originally started without bucketing.
    """
    metadata_key = f"state buckets of {name}"
    with warehouse.transaction() as transaction:
        if not _get_checkpoint_location(warehouse, name).exists():
            min_buckets = MIN_BUCKETS_PER_PARTITION * get_shuffle_partitions(
                warehouse.spark
            )
            transaction.notes[metadata_key] = max(
                min_buckets, history.count() // ROWS_PER_BUCKET
            )
    return transaction.notes.get(metadata_key)


def create_checkpointed_writer(
    stream: DataFrame, checkpoint: Location, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that saves its progress to ``checkpoint`` and resumes on restart.

    ``every`` is a trigger interval such as ``"1 minute"``. Without one, the query processes all
    available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint.path).trigger(
        **trigger
    )


def start_transactional_sink(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows.

    Staged changes are committed atomically with the batch ID, so a batch replayed after a failure
    is never applied twice. Scratch directories allocated during a batch are deleted when it ends.
    """
    last_batch_key = f"last batch of {name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(), warehouse.transaction() as transaction:
            if batch_id > transaction.notes.get(last_batch_key, -1):
                process_batch(transaction, batch_df)
                transaction.notes[last_batch_key] = batch_id
            else:
                # A replayed batch must still be evaluated for the state store to advance.
                batch_df.write.format("noop").mode("append").save()

    writer = create_checkpointed_writer(
        stream, _get_checkpoint_location(warehouse, name), every
    )
    return writer.outputMode("update").foreachBatch(write_batch).start()


def start_upsert_sink(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    key: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the results of a streaming aggregation into the table ``name``."""

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(name, batch_df, key)

    warehouse.ensure({name: stream.schema})
    return start_transactional_sink(stream, warehouse, name, upsert_batch, every)


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate; if one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _get_checkpoint_location(warehouse: Warehouse, name: str) -> Location:
    return warehouse.root / "_streams" / name
