"""Tests that streaming output is independent of micro-batch boundaries, crashes and restarts."""

import os
import re
import time
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.shops import ORDERS_HEADER, make_edge_case_shop, make_order_record
from tests.support import (
    assert_matches_sql,
    configured,
    append_table_file,
    rows,
    write_shop,
)
from tillwise.plans import live
from tillwise.plans.shop import Shop
from tillwise.sources import csv_folders
from tillwise.sources.erp import stream_table
from tillwise.sources.scratch import allocate_scratch_dir
from tillwise.sources.warehouse import Transaction, Warehouse
from tillwise.streaming import order_feed, order_files, sales, sink

STREAMED = {
    "stream_order_upsert": ["order_feed"],
    "stream_quality_monitor": ["order_feed"],
    "stream_daily_sales": ["order_feed"],
    "stream_customer_metrics": ["sales_orders"],
    "stream_demand_forecast": ["order_items"],
    "stream_order_payment_match": ["sales_orders", "payments"],
}


def run_and_crash(
    run_job, after_publishing: bool, expected_error=StreamingQueryException
) -> None:
    """Run a job and simulate a crash immediately before or after it commits new rows."""
    original_commit = Transaction._commit

    def failing_commit(transaction: Transaction) -> None:
        if after_publishing or not transaction._staged:
            original_commit(transaction)
        if transaction._staged:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected_error, match="simulated crash"
    ):
        patch.setattr(Transaction, "_commit", failing_commit)
        run_job()


@pytest.mark.parametrize("job", STREAMED)
def test_result_is_unaffected_by_batching_crashes_and_restarts(spark, tmp_path, job):
    tables = make_edge_case_shop()
    data_path = tmp_path / "data"
    streamed_tables = {name: tables.pop(name) for name in STREAMED[job]}
    write_shop(data_path, **tables)

    def append_batch(batch_index: int) -> None:
        for name, records in streamed_tables.items():
            records_with_ids = [
                {"id": record_id} | record for record_id, record in enumerate(records)
            ]
            append_table_file(data_path, name, records_with_ids[batch_index::3])

    def run_job():
        return getattr(live, job)(spark, str(data_path), str(tmp_path / "out"))

    append_batch(2)
    run_job()
    append_batch(0)
    run_and_crash(run_job, after_publishing=False)
    run_and_crash(run_job, after_publishing=True)
    append_batch(1)
    assert_matches_sql(run_job(), job, str(data_path))


def test_running_stream_moves_corrected_order_to_new_date(spark, tmp_path):
    data_path = tmp_path / "data"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    order = {"id": 1, "channel": "pos", "total": 5, "placed_at": "2026-08-01 10:00"}
    correction = {
        "feed_id": 2,
        "placed_at": "2026-08-02 10:00",
        "updated_at": "2026-09-01",
    }
    append_table_file(data_path, "order_feed", [order])
    feed_stream = stream_table(spark, str(data_path), "order_feed")
    query = order_feed.start_daily_sales_stream(
        feed_stream, warehouse, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(warehouse.read(order_feed.DAILY_SALES)) == [
            (1, date(2026, 8, 1), 1, 5)
        ]
        append_table_file(data_path, "order_feed", [order | correction])
        time.sleep(0.5)
        query.processAllAvailable()
        assert rows(warehouse.read(order_feed.DAILY_SALES)) == [
            (1, date(2026, 8, 2), 1, 5)
        ]
    finally:
        query.stop()


def test_invalid_records_are_quarantined_once_with_missing_fields_listed(
    spark, tmp_path
):
    valid = {"salesperson_id": None}
    invalid = {"feed_id": 9, "id": 1, "total": None, "status": None}
    data_dir = write_shop(tmp_path / "data", order_feed=[valid, invalid, invalid])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert rows(
        live.stream_order_upsert(spark, data_dir, warehouse.root.path), "feed_id"
    ) == [(1,)]
    live.merge_order_feed(spark, data_dir, warehouse.root.path)
    for table in ("rejected_orders", "feed_quarantine"):
        assert rows(warehouse.read(table), "feed_id", "missing") == [
            (9, "status, total")
        ]


def test_failed_merge_preserves_existing_orders_and_retries_are_idempotent(
    spark, awkward, tmp_path
):
    data_dir, target_dir = awkward, str(tmp_path)
    run_and_crash(
        lambda: live.merge_order_feed(spark, data_dir, target_dir), True, OSError
    )
    run_and_crash(
        lambda: live.merge_order_feed(spark, data_dir, target_dir), False, OSError
    )
    assert set(rows(Warehouse(spark, target_dir).read("orders"), "outcome")) == {
        ("kept",)
    }
    for _ in range(2):
        merged_df = live.merge_order_feed(spark, data_dir, target_dir)
        assert_matches_sql(merged_df, "merge_order_feed", data_dir)


def test_out_of_order_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    landing_dir = str(tmp_path / "landing")

    def write_and_ingest(export_dir: Path, mtime: int, *records: str) -> list[tuple]:
        export_dir.mkdir(parents=True)
        (export_dir / "orders.csv").write_text("\n".join([ORDERS_HEADER, *records]))
        os.utime(export_dir / "orders.csv", (mtime, mtime))
        order_files.start_order_ingestion_stream(
            spark, str(input_dir), landing_dir
        ).awaitTermination()
        return rows(
            order_files.landed_orders(spark, landing_dir),
            "export_no",
            "order_id",
            "ragged",
        )

    assert (
        write_and_ingest(
            input_dir / "export_7", 10**9, make_order_record(1), make_order_record(1)
        )
        == [(7, 1, False)] * 2
    )
    assert (
        write_and_ingest(input_dir / "export_2", 10**8, "x,y")
        == [(2, None, True)] + [(7, 1, False)] * 2
    )


def test_large_input_file_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_folders, "LARGE_FILE_BYTES", 100)
    records = [
        make_order_record(n, status=('5" nail', "paid")[n % 2]) for n in range(40)
    ]
    records += [make_order_record(40, status='"two\r\nlines"'), '41,"never closed']
    (tmp_path / "export_1").mkdir()
    (tmp_path / "export_1" / "orders.csv").write_text(
        "\r\n".join([ORDERS_HEADER, *records])
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        ingested_df = live.stream_export_ingest(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert rows(ingested_df, "order_id", "ragged") == [(n, n == 41) for n in range(42)]
    assert len(ingested_df.inputFiles()) > 2


@pytest.mark.parametrize("job", list(STREAMED)[2:])
def test_incremental_batch_does_not_scan_full_history(
    spark, tmp_path, monkeypatch, job
):
    data_path = tmp_path / "data"
    output_path = tmp_path / "out"
    plans = []
    tables = (
        "order_feed",
        "sales_orders",
        "order_items",
        "product_variants",
        "products",
    )
    write_shop(data_path, **dict.fromkeys(tables, [{}]))
    getattr(live, job)(spark, str(data_path), str(output_path))
    append_table_file(data_path, STREAMED[job][0], [{"id": 2}])
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        getattr(live, job)(spark, str(data_path), str(output_path))
    scans = re.findall(
        rf"{output_path}/(\w+)/.*PartitionFilters: \[(.*?)]", "\n".join(plans)
    )
    # The daily table needs no pruning: it has one row per store and day regardless of order volume.
    assert plans and all(
        filters or table == order_feed.DAILY_SALES for table, filters in scans
    )


def test_stream_cleans_up_micro_batch_scratch_files(spark, tmp_path):
    data_path = tmp_path / "data"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    scratch_dir = Path(allocate_scratch_dir(spark, "probe").path).parent
    initial_entries = set(scratch_dir.iterdir())
    for order_id in range(5):
        append_table_file(
            data_path, "order_feed", [{"id": order_id, "channel": "pos", "total": 1}]
        )
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        file_per_batch_stream = stream_table(
            spark, str(data_path), "order_feed", batch_bytes=1
        )
        query = order_feed.start_daily_sales_stream(file_per_batch_stream, warehouse)
        query.awaitTermination()
    assert (
        query.lastProgress["batchId"] == 4
        and set(scratch_dir.iterdir()) == initial_entries
    )
    assert rows(warehouse.read(order_feed.DAILY_SALES), "order_count") == [(5,)]


@pytest.fixture
def two_buckets(spark, monkeypatch):
    monkeypatch.setattr(sink, "MIN_BUCKETS_PER_PARTITION", 1)
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def count_updated_state_rows(query) -> int:
    query.awaitTermination()
    return query.lastProgress["stateOperators"][0]["numRowsUpdated"]


def read_last_write(warehouse: Warehouse, table: str):
    latest_dir = warehouse.root / warehouse.snapshot().revision(table)[-1]
    return warehouse.spark.read.parquet(latest_dir.path)


def test_customer_state_is_bucketed_and_only_updated_customers_are_written(
    spark, tmp_path, two_buckets
):
    data_path = tmp_path / "data"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    shop = Shop(
        spark,
        write_shop(data_path, sales_orders=[{"customer_id": n} for n in range(200)]),
    )

    def run_stream() -> int:
        orders_stream = stream_table(spark, str(data_path), "sales_orders")
        static_dfs = shop.items, shop.variants, shop.products
        return count_updated_state_rows(
            sales.start_customer_metrics_stream(orders_stream, *static_dfs, warehouse)
        )

    assert run_stream() == 2
    append_table_file(data_path, "sales_orders", [{"id": 201, "customer_id": 7}])
    with configured(spark, {"spark.sql.shuffle.partitions": 97}):
        assert run_stream() == 1
    written_df = read_last_write(warehouse, sales.CUSTOMER_METRICS)
    assert rows(written_df, "customer_id", "frequency") == [(7, 2)]


def test_state_bucket_count_scales_with_history_size(spark, tmp_path, two_buckets):
    warehouse = Warehouse(spark, str(tmp_path))
    bucket_counts = [
        sink.state_buckets(warehouse, "totals", spark.range(n))
        for n in (0, 10**5, 10**6)
    ]
    assert bucket_counts == [2, 100, 1000]


@pytest.mark.parametrize("begun_with_buckets", [True, False])
def test_restart_preserves_null_customers_duplicate_orders_and_large_ids(
    spark, tmp_path, two_buckets, begun_with_buckets
):
    large_ids = [2**60 + n for n in range(6)]
    order_rows = [
        (1, None, 3),
        (2, 5, None),
        (3, 5, 1),
        (3, 5, 1),
        *((4, n, 2) for n in large_ids),
    ]
    orders = [dict(zip(("id", "customer_id", "total"), order)) for order in order_rows]
    static_tables = {
        "order_items": [{"order_id": 1}],
        "product_variants": [{}],
        "products": [{}],
    }
    data_dir = write_shop(tmp_path / "data", sales_orders=orders, **static_tables)
    output_path = tmp_path / "out"
    with pytest.MonkeyPatch.context() as patch:
        if not begun_with_buckets:
            patch.setattr(sales, "state_buckets", lambda *_: None)
        live.stream_customer_metrics(spark, data_dir, str(output_path))
    append_table_file(tmp_path / "data", "sales_orders", orders)
    assert rows(live.stream_customer_metrics(spark, data_dir, str(output_path))) == [
        # Null keys never match in an upsert, so the old row is kept alongside the new one.
        (None, 3, 1, 3, 1, None),
        (None, 6, 2, 3, 1, None),
        (5, 4, 6, Decimal("0.67"), 0, None),
        *((customer_id, 4, 2, 2, 0, None) for customer_id in large_ids),
    ]


def test_product_state_is_bucketed_and_only_changed_months_are_written(
    spark, tmp_path, two_buckets
):
    data_path = tmp_path / "data"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    ids, months = range(1, 51), range(2, 8)
    data_dir = write_shop(
        data_path,
        sales_orders=[{"placed_at": f"2025-0{month}-15"} for month in (1, *months)],
        order_items=[
            {"order_id": m, "product_variant_id": n} for n in ids for m in months
        ],
        product_variants=[{"product_id": n} for n in ids],
        products=[{} for _ in ids],
    )
    orders_df, _, *dimension_dfs = Shop(spark, data_dir).sales_tables

    def run_stream() -> int:
        items_stream = stream_table(spark, data_dir, "order_items")
        return count_updated_state_rows(
            sales.start_monthly_demand_stream(
                orders_df, items_stream, *dimension_dfs, warehouse
            )
        )

    def process_item(month: int, quantity: int) -> list[tuple]:
        item = {"order_id": month, "product_variant_id": 7, "quantity": quantity}
        append_table_file(data_path, "order_items", [item])
        assert run_stream() == 1
        written_df = read_last_write(warehouse, sales.MONTHLY_DEMAND)
        return rows(
            written_df.selectExpr(
                "product_id", "month(sale_month)", "units", "next_forecast"
            )
        )

    assert run_stream() == 2
    assert process_item(month=1, quantity=4) == [(7, 1, 4, None), (7, 3, 1, 2)]
    assert process_item(month=4, quantity=3) == [
        (7, 4, 4, 2),
        (7, 5, 1, 2),
        (7, 6, 1, 2),
    ]
    assert process_item(month=4, quantity=0) == []


def test_monthly_demand_keeps_null_dates_duplicates_and_null_quantities(
    spark, tmp_path, two_buckets
):
    item_rows = [
        (1, 1, 2),
        (1, 1, 2),
        (2, 1, 5),
        (1, 2, None),
        (None, 1, 9),
        (1, None, 9),
        (1, 3, 9),
    ]
    data_dir = write_shop(
        tmp_path,
        sales_orders=[{}, {"placed_at": None}],
        order_items=[
            dict(zip(("order_id", "product_variant_id", "quantity"), row))
            for row in item_rows
        ],
        product_variants=[{"product_id": n} for n in (1, 2, None)],
        products=[{}, {}],
    )
    assert rows(live.stream_demand_forecast(spark, data_dir)) == [
        (1, None, 5, None),
        (1, date(2025, 1, 1), 4, None),
        (2, date(2025, 1, 1), 0, None),
    ]


def test_forecast_shuffles_monthly_totals_once(spark, tmp_path, monkeypatch):
    tables = ("sales_orders", "order_items", "product_variants", "products")
    original_upsert, plans = Transaction.upsert, []

    def spy_upsert(transaction: Transaction, name: str, changes_df, key) -> None:
        plans.append(changes_df._jdf.queryExecution().executedPlan().toString())
        original_upsert(transaction, name, changes_df, key)

    monkeypatch.setattr(Transaction, "upsert", spy_upsert)
    live.stream_demand_forecast(
        spark, write_shop(tmp_path, **dict.fromkeys(tables, [{}]))
    )
    assert [plan.count("Exchange") for plan in plans] == [1]
