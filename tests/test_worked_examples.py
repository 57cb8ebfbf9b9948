"""Small hand-computed test cases covering ties, boundaries and nulls for each job."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shops import ORDERS_HEADER, make_order_record
from tests.support import (
    make_archive_tables,
    assert_same_rows,
    records,
    rows,
    write_shop,
)
from tillwise.functions.text import identifier_of
from tillwise.operators.demand import ShortHistoryError
from tillwise.operators.recommend import UnknownProductError
from tillwise.plans import (
    catalogue,
    current,
    customers,
    dashboard,
    exports,
    inventory,
    recommendations,
)
from tillwise.sources.views import run_sql
from tillwise.sources.warehouse import Warehouse


def make_sales_tables(*sales: tuple, products: list[dict]) -> dict[str, list[dict]]:
    """Build sales tables with one order per (customer, product, quantity, day), at unit price 10."""
    items = [
        (n, product, units, 10 * units)
        for n, (_, product, units, _) in enumerate(sales, 1)
    ]
    return {
        "products": products,
        "product_variants": [
            {"product_id": product_id} for product_id in range(1, len(products) + 1)
        ],
        "sales_orders": records(
            "customer_id placed_at", *((sale[0], sale[3]) for sale in sales)
        ),
        "order_items": records(
            "order_id product_variant_id quantity line_total", *items
        ),
    }


def january(day: int) -> datetime:
    return datetime(2025, 1, day)


def make_stock_movements(*movements: tuple) -> list[dict]:
    dated_rows = (
        (variant, quantity, str(january(day))) for variant, quantity, day in movements
    )
    return records("product_variant_id quantity occurred_at", *dated_rows)


def counts(*levels: tuple) -> list[dict]:
    dated_rows = ((*level, str(january(day))) for *level, day in levels)
    return records(
        "product_variant_id location_id quantity_on_hand updated_at", *dated_rows
    )


def test_reconciles_latest_lowest_stock_count_with_ledger_as_of_count_time(
    spark, tmp_path
):
    movements = make_stock_movements(
        (1, 5, 1), (1, -2, 3), (1, 9, 4), (2, 4, 1), (3, 1, 1), (3, -1, 2)
    )
    levels = counts(
        (1, 1, 3, 3), (2, 1, 4, 1), (2, 1, 7, 2), *[(2, 1, 6, 2)] * 2, (4, 1, -1, 1)
    )
    data_dir = write_shop(tmp_path, stock_movements=movements, stock_levels=levels)
    assert rows(inventory.stock_ledger_reconciliation(spark, data_dir)) == [
        (2, 1, january(2), 6, 4, 2),
        (3, 1, None, None, 0, None),
        (4, 1, january(1), -1, 0, -1),
    ]


def test_stockout_lasts_until_net_balance_at_a_timestamp_is_positive(spark, tmp_path):
    history = [
        (2, 1),
        (-2, 2),
        (-3, 3),
        (9, 4),
        (-6, 4),
        (1, 5),
        (-4, 6),
        (4, 6),
        (-1, 7),
    ]
    movements = make_stock_movements(
        *((1, *movement) for movement in history), (2, -0.5, 1), (2, 1, 2)
    )
    data_dir = write_shop(tmp_path, stock_movements=movements)
    assert rows(inventory.stockout_periods(spark, data_dir)) == [
        (1, 1, january(2), january(5), -3),
        (1, 1, january(7), None, 0),
        (2, 1, january(1), january(2), Decimal("-0.5")),
    ]


def test_stock_cover_uses_three_months_of_demand(spark, tmp_path):
    days = ["2026-04-30 23:59:59", "2026-05-01", "2026-07-31 23:59:59", "2026-08-01"]
    sales = [*((1, 1, 3, day) for day in days), (1, 2, 3, days[1]), (1, 3, -1, days[1])]
    levels = counts((1, 1, 4.5, 2), (1, 1, 9, 2), (1, 1, 1, 1), (1, 2, -7, 1))
    levels += counts((2, 1, 12, 1), (3, 1, 1, 1))
    data_dir = write_shop(
        tmp_path, stock_levels=levels, **make_sales_tables(*sales, products=[{}] * 4)
    )
    assert rows(inventory.stock_cover_risk(spark, data_dir)) == [
        (1, 2, Decimal("4.5"), 2.25, 2, "short"),
        (2, 1, 12, 12, 0, "ok"),
        (3, 0, 1, None, 0, "excess"),
        (4, 0, 0, None, 0, "ok"),
    ]


def test_category_rollup_counts_distinct_descendants_and_buyers_despite_cycles(
    spark, tmp_path
):
    tree = records("name parent_category_id", *zip("abcdef", [None, 1, 2, 5, 4, 99]))
    sales = [
        (*purchase, 2, "2025-01-01")
        for purchase in [(1, 1), (1, 2), (2, 2), (3, 3), (4, 4)]
    ]
    products = records("category_id", (1,), (3,), (4,), (99,))
    data_dir = write_shop(
        tmp_path, categories=tree, **make_sales_tables(*sales, products=products)
    )
    assert rows(catalogue.category_tree_rollup(spark, data_dir)) == [
        (1, "a", 3, 6, 60, 2),
        (2, "b", 2, 4, 40, 2),
        (3, "c", 1, 4, 40, 2),
        (4, "d", 2, 2, 20, 1),
        (5, "e", 2, 2, 20, 1),
        (6, "f", 1, 0, 0, 0),
    ]


def test_cohorts_include_inactive_months_through_latest_order_month(spark, tmp_path):
    orders = records(
        "customer_id total placed_at",
        (1, 10, "2024-12-31 23:59:59"),
        (2, 5, "2024-12-01"),
        (1, 7, "2025-02-01"),
        (1, -2, "2025-02-28"),
        (3, 4, "2025-01-01"),
    )
    result_df = customers.customer_retention_cohorts(
        spark, write_shop(tmp_path, sales_orders=orders)
    )
    assert rows(result_df) == [
        (date(2024, 12, 1), 0, 2, 2, 15, 1),
        (date(2024, 12, 1), 1, 2, 0, 0, 0),
        (date(2024, 12, 1), 2, 2, 1, 5, 0.5),
        (date(2025, 1, 1), 0, 1, 1, 4, 1),
        (date(2025, 1, 1), 1, 1, 0, 0, 0),
    ]


def test_cube_counts_distinct_orders_and_customers_per_group(spark, tmp_path):
    products = records("category_id", (7,), (8,))
    tables = make_sales_tables(
        (1, 1, 1, "2024-12-31"), (1, 1, 2, "2025-01-01"), products=products
    )
    tables["order_items"].append(
        dict(order_id=2, product_variant_id=2, quantity=4, line_total=40)
    )
    expected = [
        (None, None, 7, 70, 2),
        (None, 7, 3, 30, 2),
        (None, 8, 4, 40, 1),
        (2024, None, 1, 10, 1),
        (2024, 7, 1, 10, 1),
        (2025, None, 6, 60, 1),
        (2025, 7, 2, 20, 1),
        (2025, 8, 4, 40, 1),
    ]
    assert_same_rows(
        rows(dashboard.sales_dashboard_cube(spark, write_shop(tmp_path, **tables))),
        [
            (year, channel, *rest, 1)
            for year, *rest in expected
            for channel in (None, "x")
        ],
    )


def test_schema_drift_compares_with_latest_export_containing_the_file(spark, tmp_path):
    files = {
        1: {"t.csv": ["id,gone,same", "2,x,7"]},
        2: {"new.csv": ["a,A", "5,x"]},
        3: {"t.csv": ["ID,extra,same", "2,,7", "2,y,8"]},
    }
    assert rows(
        exports.schema_drift(spark, write_shop(tmp_path, **make_archive_tables(files)))
    ) == [
        (
            2,
            "new.csv",
            "a",
            "added",
            None,
            1,
            None,
            "INTEGER",
            None,
            False,
            None,
            False,
        ),
        (
            3,
            "t.csv",
            "extra",
            "added",
            None,
            2,
            None,
            "VARCHAR(255)",
            None,
            True,
            None,
            False,
        ),
        (
            3,
            "t.csv",
            "gone",
            "removed",
            2,
            None,
            "VARCHAR(255)",
            None,
            False,
            None,
            False,
            None,
        ),
        (
            3,
            "t.csv",
            "id",
            "changed",
            1,
            1,
            "INTEGER",
            "INTEGER",
            False,
            False,
            True,
            False,
        ),
    ]


def test_composite_key_discovery_returns_only_minimal_keys_without_blanks(
    spark, tmp_path
):
    files = {
        "keyed.csv": [" Id ,a", "1,1", "2,2"],
        "pair.csv": ["id,b,c,d", "1,1,7,p", "1,2,07,q", "2, 1 ,8,"],
        "repeated.csv": ["a,b", "1,2", "1,2"],
        "empty.csv": ["a"],
    }
    result_df = exports.composite_key_discovery(
        spark, write_shop(tmp_path, **make_archive_tables({1: files}))
    )
    assert rows(result_df) == [("pair.csv", 1, 2, 3), ("pair.csv", 3, 3, 3)]


def test_foreign_key_requires_parent_to_contain_95_percent_of_child_values(
    spark, tmp_path
):
    row_counts = {
        "all.csv": 30,
        "b.csv": 19,
        "B.csv": 19,
        "few.csv": 18,
        "tight.csv": 20,
    }
    files = {
        name: ["id", *map(str, range(row_count))]
        for name, row_count in row_counts.items()
    }
    files["child.csv"] = [
        "blank_id,Owner_ID",
        *(f", {n % 20}" for n in range(25)),
        ", ",
    ]
    result_df = exports.foreign_key_discovery(
        spark, write_shop(tmp_path, **make_archive_tables({1: files}))
    )
    assert rows(result_df) == [
        ("child.csv", 2, "B.csv", 20, 19, 19, 3),
        ("child.csv", 2, "all.csv", 20, 30, 20, 2),
        ("child.csv", 2, "b.csv", 20, 19, 19, 4),
        ("child.csv", 2, "tight.csv", 20, 20, 20, 1),
    ]


def test_cold_start_ranks_by_same_brand_then_buyer_count_then_lowest_id(
    spark, tmp_path
):
    products = records(
        "category_id brand_id", *[(1, 2)] * 5, (1, 1), (2, 1), (1, 1), (3, 1)
    )
    purchases = [*((1, product) for product in range(1, 8)), (2, 5), (1, 4), (2, 7)]
    sales = [(*purchase, 0, "2025-01-01") for purchase in purchases]
    data_dir = write_shop(tmp_path, **make_sales_tables(*sales, products=products))
    assert rows(recommendations.cold_start_recommendations(spark, data_dir)) == [
        (8, 1, 6, True, 1),
        (8, 2, 5, False, 2),
        (8, 3, 1, False, 1),
        (8, 4, 2, False, 1),
        (8, 5, 3, False, 1),
    ]


def test_holdout_targets_only_first_time_purchases_by_existing_customers(
    spark, tmp_path
):
    train_sales = [
        (*p, 1, "2025-12-31 23:59:59") for p in [(1, 1), (1, 2), (2, 1), (3, 3)]
    ]
    test_sales = [(*p, 1, "2026-01-01") for p in [(1, 1), (2, 2), (3, 4), (4, 1)]]
    data_dir = write_shop(
        tmp_path, **make_sales_tables(*train_sales, *test_sales, products=[{}] * 4)
    )
    assert rows(recommendations.recommender_holdout(spark, data_dir)) == [
        ("popularity", 2, 4, 1, 0.5),
        ("similarity", 2, 1, 1, 0.5),
    ]


def test_dashboard_refresh_is_atomic(spark, tmp_path):
    sales = [(1, 1, 3, "2025-10-06"), (1, 1, 6, "2025-12-01"), (1, 1, 9, "2026-02-02")]
    sales.append((1, 2, 1, "2026-02-02"))
    data_dir = write_shop(
        tmp_path,
        **make_sales_tables(*sales, products=records("name", ("Jib",), ("Oar",))),
    )
    output_dir = str(tmp_path / "dashboard")
    metrics_df = dashboard.dashboard_refresh(spark, data_dir, output_dir=output_dir)
    assert_same_rows(
        rows(
            metrics_df.where("page IN ('forecast', 'similar') OR label = 'order_items'")
        ),
        [
            ("forecast", "forecast", 1, "2026-01", 3, False),
            ("forecast", "forecast", 2, "2026-02", 2, False),
            ("forecast", "forecast", 3, "2026-03", 5, False),
            ("forecast", "actual", 1, "2026-01", 0, False),
            ("forecast", "actual", 2, "2026-02", 9, False),
            ("forecast", "actual", 3, "2026-03", 0, False),
            ("forecast", "mae", 1, "Jib", 5, False),
            ("overview", "row_count", 3, "order_items", 4, False),
            ("similar", "similarity", 1, "Oar", 1, True),
        ],
    )
    assert rows(spark.sql("SELECT DISTINCT mae FROM demand_forecast")) == [(5,)]
    for name, error in [("Oar", ShortHistoryError), ("Mast", UnknownProductError)]:
        with pytest.raises(error, match=name):
            dashboard.dashboard_refresh(spark, data_dir, name, output_dir)
    assert Warehouse(spark, output_dir).snapshot().version == 1


def make_shop_export(**extra_tables: list[str]) -> dict[str, list[str]]:
    """Build the CSV files of a sample export.

    Customer 5 buys two units each of 13 products in distinct categories. Customer 6 buys two units
    of one product.
    """
    product_ids = range(2, 15)
    tables = {
        "customers": ["id,legal_name", "5,Zoe", "5,Ana"],
        "products": ["id,name,category_id", *(f"{n},p{n},{n}" for n in product_ids)],
        "product_variants": ["id,product_id", *(f"{n},{n}" for n in product_ids)],
        "orders": [
            ORDERS_HEADER,
            *(make_order_record(n, customer_id=n + 3, total=n) for n in (2, 3)),
        ],
        "order_items": [
            "id,order_id,product_variant_id,quantity,line_total",
            *(f"{n},2,{n},2,20.0" for n in product_ids),
            "20,3,2,2,20.0",
            "21,99,2,2,20.0",
        ],
    }
    return {f"{name}.csv": lines for name, lines in (tables | extra_tables).items()}


def test_sql_reflects_accepted_exports_and_ignores_rejected_ones(spark, tmp_path):
    updated_orders = [ORDERS_HEADER, make_order_record(2, customer_id=5, total=8)]
    files = {
        1: make_shop_export(),
        2: {"orders.csv": updated_orders},
        3: {"orders.csv": [*updated_orders, "ragged"]},
    }
    result_df = current.sql_on_current_tables(
        spark, write_shop(tmp_path, **make_archive_tables(files))
    )
    assert rows(result_df) == [
        (1, 5, "Ana", 2, 1, 2, 13, 1, 19),
        (1, 6, None, 3, 1, 3, 1, None, 19),
        (2, 5, "Ana", 8, 1, 8, 13, 1, 18),
        (3, 5, "Ana", 8, 1, 8, 13, 1, 18),
    ]


def test_net_sales_subtracts_refunds_and_quarantines_unmatched_return_items(
    spark, tmp_path
):
    return_items = [
        "id,return_id,order_item_id,quantity,action,unit_refund_amount",
        "2,7,20,0.5,refund,0.0001",
        "3,7,20,3,refund,10",
        "4,7,20,1,refund,",
        "5,7,20,2,exchange,10",
        "6,7,20,9,Refund,10",
        "7,8,20,9,refund,10",
        "8,7,21,9,refund,10",
    ]
    files = make_shop_export(returns=["id", "7", "7"], return_items=return_items)
    data_dir = write_shop(tmp_path, **make_archive_tables({1: files}))
    output_dir = str(tmp_path / "out")
    net_sales_df = current.net_sales_after_returns(spark, data_dir, output_dir).drop(
        "sale_month"
    )
    assert rows(net_sales_df.where("product_id = 2")) == [
        (5, 2, 2, 0, 0, 2, 20, 0, 20),
        (6, 2, 2, 4.5, 2, -2.5, 20, Decimal("30.0001"), Decimal("-10.0001")),
    ]
    unmatched_df = run_sql(
        spark, output_dir, "SELECT id, reason FROM unmatched_return_items"
    )
    assert rows(unmatched_df) == [(7, "no_such_return"), (8, "no_such_line")]
    customer_revenue_df = Warehouse(spark, output_dir).read("net_revenue_by_customer")
    assert rows(customer_revenue_df) == [(5, 260), (6, Decimal("-10.0001"))]


def test_name_normalization_treats_superscripts_but_not_fractions_as_digits(
    spark, tmp_path
):
    expected = {
        "² x": "col_²_x",
        "①": "col_①",
        "🄁": "col_🄁",
        "7": "col_7",
        "½ x": "½_x",
        "--": "col",
    }
    data_dir = write_shop(tmp_path, products=[{"name": name} for name in expected])
    actual = rows(
        catalogue.normalize_product_names(spark, data_dir), "product_id", "normal_name"
    )
    assert (
        [name for _, name in actual]
        == list(map(identifier_of, expected))
        == list(expected.values())
    )
