import csv
from pathlib import Path

import pytest

from tests.shops import make_minimal_shop
from tests.support import make_erp_table, rows
from tillwise.cli import main
from tillwise.plans.registry import discover_jobs


@pytest.fixture
def export(spark, tmp_path) -> Path:
    """Write the minimal shop dataset as CSV files and return their directory."""
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for table, records in make_minimal_shop().items():
        data = make_erp_table(table, records)
        with open(
            export_dir / f"{table.removeprefix('sales_')}.csv", "w", newline=""
        ) as file:
            csv.writer(file).writerows(
                [data.column_names, *zip(*data.to_pydict().values())]
            )
    return export_dir


def test_jobs_run_on_loaded_warehouse(spark, export, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "loyal")
    assert main(["load", str(export), warehouse]) == 0
    assert (
        main(
            [
                "loyal_customers",
                warehouse,
                "--min-categories",
                "2",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(output_dir), "rank_no", "customer_id") == [
        (1, 1),
        (2, 2),
    ]
    assert (
        main(
            [
                "demand_forecast_report",
                warehouse,
                "--name",
                "Jib",
                "--months",
                "2025-04-01",
            ]
        )
        == 0
    )
    assert "|Jib|2025-04-01|2.0|4|" in capsys.readouterr().out.replace(" ", "")
    assert main(["recommend_by_name", warehouse, "--name", "Unsold"]) == 1
    assert "no product named 'Unsold' has been sold" in capsys.readouterr().err


def test_insights_command_runs_end_to_end(spark, export, tmp_path, capsys):
    assert (
        main(
            ["insights", str(export), str(tmp_path / "warehouse"), "--name", "Outboard"]
        )
        == 0
    )
    assert "|similar_product|1|Line|0.707" in capsys.readouterr().out.replace(" ", "")
    assert (
        "CREATE TABLE order_items ("
        in (tmp_path / "warehouse" / "schema.sql").read_text()
    )


def test_check_and_schema_commands_run_before_load(spark, export, tmp_path, capsys):
    assert main(["check", str(export)]) == 0
    assert "|1|6|13|" in capsys.readouterr().out.replace(" ", "")
    assert (
        main(
            ["schema", str(export), str(tmp_path / "schema.sql"), "--dialect", "spark"]
        )
        == 0
    )
    assert (tmp_path / "schema.sql").read_text().count("USING parquet;") == 5


def test_rejected_load_fails_with_error_message(spark, tmp_path, capsys):
    (tmp_path / "t.csv").write_text("a,b\n1\n")
    assert main(["reload", str(tmp_path), str(tmp_path / "warehouse")]) == 1
    assert "t.csv: 1 records have another number of fields" in capsys.readouterr().err


def test_rejected_orders_file_fails_command(spark, tmp_path, capsys):
    (tmp_path / "export_2").mkdir()
    (tmp_path / "export_2" / "orders.csv").write_text("id\n1\n")
    assert main(["load_orders_typed", str(tmp_path)]) == 1
    assert (
        "orders.csv: 1 records have another number of fields" in capsys.readouterr().err
    )


def test_refreshed_warehouse_is_queryable_by_table_name(
    spark, export, tmp_path, capsys
):
    warehouse = str(tmp_path / "warehouse")
    assert main(["refresh", str(export), warehouse]) == 0
    assert main(["sql", warehouse, "SELECT count(*) AS n, 'orders' FROM orders"]) == 0
    assert "|6|orders|" in capsys.readouterr().out.replace(" ", "")
    assert main(["sql", warehouse, "SELECT * FROM invoices"]) == 1


def test_forecast_fails_for_unknown_product_or_insufficient_history(
    spark, miniature, capsys
):
    assert main(["demand_forecast_report", miniature, "--name", "Jbi"]) == 1
    assert "no product is named 'Jbi'" in capsys.readouterr().err
    assert (
        main(["demand_forecast_report", miniature, "--name", "Unsold", "--strict"]) == 1
    )
    assert "too few months" in capsys.readouterr().err


def test_empty_directory_loads_without_error(spark, tmp_path):
    assert main(["load", str(tmp_path), str(tmp_path / "warehouse")]) == 0


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
