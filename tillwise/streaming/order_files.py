"""Incrementally ingest order files as exports arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from tillwise.ingest.conversion import cast_records
from tillwise.ingest.definitions import ORDERS, ORDERS_FILE
from tillwise.sources.archive import FOLDER_PREFIX
from tillwise.sources.csv_blocks import FilePart
from tillwise.sources.csv_folders import CsvReader, read_header
from tillwise.sources.exports import parse_fields
from tillwise.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, Location
from tillwise.sources.scratch import create_literal_df
from tillwise.sources.warehouse import Transaction, Warehouse
from tillwise.streaming.sink import start_transactional_sink

LANDED_ORDERS = "landed_orders"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LANDING_SCHEMA = "export_no int, order_id bigint, total decimal(18,4), placed_at timestamp_ntz, ragged boolean"


def start_order_ingestion_stream(
    spark: SparkSession, input_dir: str, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each ``input_dir/export_<number>/orders.csv`` to a typed table, exactly once.

    Files must be moved into ``input_dir`` atomically. Malformed records never fail the stream:
    unparseable values become null, and records with the wrong field count are flagged ``ragged``.
    The stream only discovers files; the batch reader loads them, splitting large ones across tasks.
    """
    input_glob = f"{Location(spark, input_dir).pattern}/{FOLDER_PREFIX}*/{ORDERS_FILE}"
    export_no = regexp_extract("path", f".*/{FOLDER_PREFIX}([^/]*)/{ORDERS_FILE}", 1)
    files_df = spark.readStream.load(
        input_glob, "binaryFile", _FILE_SCHEMA, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    warehouse = Warehouse(spark, landing_dir)
    warehouse.ensure({LANDED_ORDERS: _LANDING_SCHEMA})

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        file_parts, export_numbers = [], []
        for file_id, (path, size, export_number) in enumerate(batch_df.collect()):
            file = Location(spark, path)
            file_parts.append(FilePart(file_id, 0, read_header(file)[1], file, size))
            export_numbers.append((file_id, export_number))
        records_df = (
            parse_fields(CsvReader(spark).read(file_parts), len(ORDERS.columns))
            .withColumn("ragged", expr("ragged OR unclosed"))
            .join(
                create_literal_df(
                    spark, export_numbers, "file_id bigint, export_no int"
                ),
                "file_id",
            )
        )
        orders_df = cast_records(records_df, ORDERS, "export_no", "ragged").selectExpr(
            "export_no", "id AS order_id", "total", "placed_at", "ragged"
        )
        transaction.append(LANDED_ORDERS, orders_df)

    file_metadata_df = files_df.select(
        "path", "length", export_no.try_cast("int").alias("export_no")
    )
    return start_transactional_sink(
        file_metadata_df, warehouse, LANDED_ORDERS, process_batch, every
    )


def landed_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the orders ingested by committed micro-batches."""
    return Warehouse(spark, landing_dir).read(LANDED_ORDERS)
