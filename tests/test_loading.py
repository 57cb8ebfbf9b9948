"""Tests that loads are lossless, atomic and idempotent. The invalid records are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.shops import ORDERS_HEADER, make_order_record
from tests.support import (
    make_archive_tables,
    assert_same_rows,
    connect_duckdb,
    rows,
    supplied,
    write_shop,
)
from tillwise.ingest import datasets, loader, quarantine
from tillwise.ingest.definitions import ORDERS
from tillwise.plans import loading as jobs
from tillwise.plans.schemas import infer_export_schema
from tillwise.plans.statements import build_job_sql
from tillwise.sources.csv_folders import ExportFolders
from tillwise.sources.erp import read_table
from tillwise.sources.views import UnknownTableError, run_sql
from tillwise.sources.warehouse import Warehouse

INITIAL_FILES = {
    "people.csv": "id,name,age\n2,Ana,30\n3,Rui,\n",
    "tags.csv": "tag\na\na\n",
}


def folders(spark, root: Path, *exports: dict[str, str]) -> ExportFolders:
    for export_no, files in enumerate(exports, 1):
        (root / str(export_no)).mkdir(exist_ok=True)
        for name, content in files.items():
            (root / str(export_no) / name).write_text(content, encoding="utf-8")
    return ExportFolders(
        spark, {n: str(root / str(n)) for n in range(1, len(exports) + 1)}
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_load_preserves_all_values(spark, tmp_path, warehouse):
    content = (
        "id,note,price,ok,day,at\n"
        ' 07 ," a,""b""\nç\\ ",1.00005,Yes,5/1/2024,2024-1-5T1:2:3\n'
        '8,"", ,0,2024-02-29,\n'
        "9,,-1e-4,,,\n"
    )
    report_df = datasets.load_exports(
        folders(spark, tmp_path, {"t.csv": content}), {1: warehouse}
    )
    date_and_timestamp = date(2024, 1, 5), datetime(2024, 1, 5, 1, 2, 3)
    assert rows(warehouse.read("t")) == [
        (7, ' a,"b"\nç\\ ', Decimal("1.0001"), True, *date_and_timestamp),
        (8, "", None, False, date(2024, 2, 29), None),
        (9, None, Decimal("-0.0001"), None, None, None),
    ]
    assert rows(report_df) == [(1, "t.csv", "t", True, 3, 3, 6, 10, Decimal(1), [])]


@pytest.mark.parametrize(
    ("files", "reason"),
    [
        ({"t.csv": "id\n2\n02\n"}, "t.csv: 1 records repeat a key"),
        ({"t.csv": "a b,A-B\n1,2\n"}, "t.csv: several columns would be named a_b"),
        ({"Tags!.csv": "tag\n"}, "several files would fill the table tags"),
    ],
)
def test_one_invalid_file_aborts_entire_load(spark, tmp_path, warehouse, files, reason):
    report_df = datasets.load_exports(
        folders(spark, tmp_path, INITIAL_FILES | files), {1: warehouse}
    )
    assert (
        rows(report_df, "committed", "loaded_rows", "problems")
        == [(False, 0, [reason])] * 3
    )
    assert warehouse.snapshot().table_names == []
    assert not list(tmp_path.glob("warehouse/**/*.parquet"))


def test_reload_rejects_invalid_records_and_preserves_existing_data(
    spark, tmp_path, warehouse
):
    reason_by_record = {
        "5,Eva": "another number of fields",
        "5,Eva,1,": "another number of fields",
        "4,Eva,1": "repeat a key",
        "5,,1": "no value in a required column",
        "5,Eva,old": "unreadable or out of range",
        "5,Eva,2147483648": "unreadable or out of range",
        f"5,{'e' * 256},1": "over 255 characters",
    }
    invalid_exports = [
        {"people.csv": f"x\n4,Ivo,9\n{record}\n", "tags.csv": "tag\nb\n"}
        for record in reason_by_record
    ]
    exports = folders(
        spark, tmp_path, INITIAL_FILES, *invalid_exports, {"new.csv": "a\n"}
    )
    history_df = datasets.reload_exports(exports, warehouse).where(
        "table_name = 'tags'"
    )
    _, *attempts = rows(
        history_df, "export_no", "committed", "source_export_no", "problems"
    )
    for attempt, reason in zip(
        attempts, [*reason_by_record.values(), "no table"], strict=True
    ):
        assert attempt[1:3] == (False, 1) and reason in attempt[3][0]
    assert rows(warehouse.read("people")) == [(2, "Ana", 30), (3, "Rui", None)]
    assert rows(warehouse.read("tags")) == [("a",), ("a",)]


def test_interrupted_reload_is_atomic_and_completes_on_restart(
    spark, tmp_path, warehouse, monkeypatch
):
    datasets.reload_exports(folders(spark, tmp_path, INITIAL_FILES), warehouse)
    second_export = {"people.csv": "a,b,c\n4,Ivo,9\n", "tags.csv": "tag\nb\n"}
    exports = folders(spark, tmp_path, INITIAL_FILES, second_export)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loader, "table_contents", raise_interrupt)
        datasets.reload_exports(exports, warehouse)
    assert rows(warehouse.read("tags")) == [("a",), ("a",)]

    history = rows(datasets.reload_exports(exports, warehouse))
    version = warehouse.snapshot().version
    assert rows(datasets.reload_exports(exports, warehouse)) == history
    assert warehouse.snapshot().version == version
    assert rows(warehouse.read("people")) == [(4, "Ivo", 9)]
    assert rows(datasets.reconcile(exports, 1, warehouse)) == [
        ("people", 2, 1, False),
        ("tags", 2, 1, False),
    ]


def test_reload_applies_changed_files_and_leaves_no_stale_rows(
    spark, tmp_path, warehouse
):
    def reload_tags(*exports: dict[str, str]) -> list[str]:
        datasets.reload_exports(folders(spark, tmp_path, *exports), warehouse)
        return [tag for (tag,) in rows(warehouse.read("tags"))]

    original, edited, later = ({"tags.csv": f"tag\n{tag}\n"} for tag in "abc")
    assert reload_tags(original) == ["a"]
    assert reload_tags(edited) == ["b"]
    assert reload_tags(edited, later) == reload_tags(original, later) == ["c"]
    (tmp_path / "2" / "tags.csv").rename(tmp_path / "2" / "tags.csv.withdrawn")
    assert reload_tags(original, {}) == ["a"]
    assert reload_tags(original, later) == ["c"]
    assert reload_tags(original) == ["a"]
    warehouse.publish("tags", warehouse.read("tags").limit(0))
    assert reload_tags(original) == ["a"]


def test_refresh_syncs_folder_and_sql_reads_only_current_snapshot(
    spark, tmp_path, warehouse
):
    export_dir = tmp_path / "export"
    warehouse_dir = warehouse.root.path
    export_dir.mkdir()
    (export_dir / "_notes.csv").write_text("note\nhello\n")
    for age in (30, 31):
        (export_dir / "people.csv").write_text(f"id,age\n2,{age}\n")
        totals_df = datasets.refresh_folder(spark, str(export_dir), warehouse_dir)
    assert rows(totals_df) == [("notes", 1, 0, 5, 0), ("people", 1, 0, 0, 0)]
    (export_dir / "people.csv").write_text("id,age\n2,old\n")
    with pytest.raises(loader.LoadRejected, match="unreadable"):
        datasets.refresh_folder(spark, str(export_dir), warehouse_dir)

    result_df = run_sql(
        spark, warehouse_dir, "SELECT age + 1, (FROM notes) FROM people"
    )
    assert rows(result_df) == [(32, "hello")]
    spark.range(1).createOrReplaceTempView("elsewhere")
    with pytest.raises(UnknownTableError, match="no table `elsewhere`.* notes, people"):
        run_sql(spark, warehouse_dir, "SELECT * FROM elsewhere")


def test_tables_with_colliding_names_are_not_created(spark, tmp_path, warehouse):
    files = {"a b.csv": ["x"], "a_b.csv": ["y"], "c.csv": ["a,A"]}
    data_dir = write_shop(tmp_path / "tables", **make_archive_tables({1: files}))
    assert rows(jobs.table_create(spark, data_dir, warehouse.root.path), "problem") == [
        ("c.csv: several columns would be named a",),
        ("several files would fill the table a_b",),
    ]
    with pytest.raises(
        loader.LoadRejected, match="fill the table a_b; c.csv: several columns"
    ):
        jobs.table_create(spark, data_dir, warehouse.root.path, must_load=True)
    assert warehouse.snapshot().table_names == []


def test_saved_schema_applies_to_later_loads(spark, tmp_path, warehouse):
    data_dir = write_shop(
        tmp_path / "tables", **make_archive_tables({1: {"t.csv": ["code", "A7"]}})
    )
    infer_export_schema(spark, data_dir, warehouse.root.path)
    datasets.reload_exports(
        folders(spark, tmp_path, {"t.csv": "code\n007\n"}), warehouse
    )
    assert rows(warehouse.read("t")) == [("007",)]


def test_orders_load_is_idempotent_and_rejects_invalid_file(spark, tmp_path, warehouse):
    exports = {
        2: {"orders.csv": [ORDERS_HEADER, make_order_record(1), make_order_record(2)]},
        3: {
            "orders.csv": [ORDERS_HEADER, make_order_record(7), make_order_record("07")]
        },
    }
    data_dir = write_shop(tmp_path / "tables", **make_archive_tables(exports))
    loaded_dfs = [
        jobs.load_orders_typed(spark, data_dir, n, warehouse.root.path)
        for n in (2, 2, 3)
    ]
    assert [df.count() for df in loaded_dfs] == [2, 2, 0]
    assert rows(warehouse.read("orders"), "id", "salesperson_id") == [
        (1, None),
        (2, None),
    ]


def test_quarantine_preserves_raw_text_and_is_idempotent(spark, tmp_path, warehouse):
    invalid_records = [
        make_order_record(7, total="1,5"),
        make_order_record("07", status='"a\nb"'),
    ]
    content = "\n".join(
        [
            ORDERS_HEADER,
            invalid_records[0],
            make_order_record(7, total=-1),
            invalid_records[1],
        ]
    )
    exports = folders(spark, tmp_path, {"orders.csv": content})
    for _ in range(2):
        quarantine.load_with_quarantine(exports, exports.files, ORDERS, warehouse)
    assert rows(warehouse.read("orders_1"), "id", "total") == [(7, -1)]
    assert rows(warehouse.read("orders_quarantine"), "verdict", "record_text") == [
        ("duplicate_key", invalid_records[1]),
        ("ragged", invalid_records[0]),
    ]


def test_insights_match_loaded_tables_and_are_stable_on_rerun(
    spark, tmp_path, warehouse
):
    actual = rows(
        jobs.exports_to_insights(spark, supplied("sf0.01"), warehouse.root.path)
    )
    table_names = [
        "sales_orders",
        "order_items",
        "product_variants",
        "products",
        "categories",
    ]
    tables = {
        name: read_table(spark, warehouse.root.path, name).toArrow()
        for name in table_names
    }
    expected = connect_duckdb(write_shop(tmp_path / "loaded", **tables)).sql(
        f"""
        SELECT 'loyal_customer', rank_no, customer_id::TEXT, ticket::DOUBLE
        FROM ({build_job_sql("loyal_customers")})
        UNION ALL SELECT 'top_category', 1, category_name, units
        FROM ({build_job_sql("loyal_top_category")})
        UNION ALL SELECT 'worst_weekday', 1, weekday_name, mean_revenue
        FROM ({build_job_sql("weekday_sales_report")}) WHERE rank_no = 1
        UNION ALL SELECT 'similar_product', rank_no, product_name, similarity
        FROM ({build_job_sql("recommend_by_name")})
        UNION ALL SELECT DISTINCT 'forecast_mae', 1, product_name, round(mae, 12)
        FROM ({build_job_sql("demand_forecast_report")})
        WHERE product_name IN (SELECT target_name FROM ({build_job_sql("recommend_by_name")}))"""
    )
    assert_same_rows(actual, expected.fetchall())
    assert len({row[0] for row in actual}) == 5
    assert (
        rows(jobs.exports_to_insights(spark, supplied("sf0.01"), warehouse.root.path))
        == actual
    )
