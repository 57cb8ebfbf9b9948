"""Small shop datasets for tests. All names, contact details and malformed records are synthetic."""

import random
from datetime import datetime, timedelta

from tests.support import make_archive_tables, records
from tillwise.ingest.definitions import ORDERS

ORDERS_HEADER = ",".join(ORDERS.column_names)


def make_order_record(id: object = 1, **overrides: object) -> str:
    """Build a valid orders CSV record, then apply any field overrides."""
    ts = "2025-01-06 10:00:00"
    fields = [id, "PV-1", "pos", 2, "", 3, "paid", "10.5", "0.5", "10.0", ts, ts, ts]
    return ",".join(
        map(str, (dict(zip(ORDERS.column_names, fields)) | overrides).values())
    )


def make_minimal_shop() -> dict[str, list[dict]]:
    """Build a dataset small enough to compute every expected result by hand."""
    return {
        "categories": records("id name", (1, "Rope"), (2, "Sail"), (3, "Motor")),
        "products": records(
            "id name category_id",
            (10, "Line", 1),
            (11, "Jib", 2),
            (12, "Outboard", 3),
            (13, "Jib", 2),
            (14, "Unsold", 1),
        ),
        "product_variants": records(
            "id product_id",
            (100, 10),
            (101, 10),
            (110, 11),
            (120, 12),
            (130, 13),
            (140, 14),
        ),
        "sales_orders": records(
            "id customer_id channel status total placed_at",
            (1, 1, "pos", "paid", "100.01", "2025-01-06 10:00:00"),
            (2, 1, "ecommerce", "paid", "100.00", "2025-03-04 09:00:00"),
            (3, 2, "pos", "confirmed", "150.02", "2025-01-06 15:00:00"),
            (4, 2, "pos", "paid", "50.00", "2025-01-14 12:00:00"),
            (5, 3, "ecommerce", "paid", "500.00", "2025-04-01 00:00:00"),
            (6, 4, "pos", "paid", "900.00", "2025-01-19 23:59:59"),
        ),
        "order_items": records(
            "order_id product_variant_id quantity",
            (1, 100, 2),
            (1, 110, 1),
            (2, 101, 3),
            (2, 120, 1),
            (3, 100, 1),
            (3, 110, 5),
            (5, 130, 4),
        ),
    }


def make_edge_case_shop(seed: int = 5) -> dict[str, list[dict]]:
    """Build a dataset with hot keys, ties, boundary values, orphans, unusual names and a category cycle."""
    rng = random.Random(seed)
    choice, randint = rng.choice, rng.randint

    def skewed_key(hot_key: int, max_key: int) -> int:
        return hot_key if randint(1, 3) == 1 else randint(-2, max_key)

    def random_timestamp(min_year: int = 2022) -> datetime:
        # A time in New York's daylight saving gap, and the boundaries of the test months.
        edge_cases = [
            "2025-03-09 02:30",
            "2025-12-31 23:59:59.999999",
            "2026-01-01",
            "2026-04-01",
        ]
        if randint(1, 6) == 1:
            return datetime.fromisoformat(
                choice([*edge_cases, "2026-08-11 23:59:59", "2026-08-12"])
            )
        return datetime(
            randint(min_year, 2026), randint(1, 12), randint(1, 28), randint(0, 23)
        )

    def make_order(order_id: int) -> dict:
        placed_at = random_timestamp() + timedelta(
            seconds=choice([0, 0, 300, 300.5, 1.999999])
        )
        total = choice(
            ["10.005", "10.005", "10.005", "-7.125", 0, 99999, randint(1, 400)]
        )
        return {
            "id": order_id,
            "customer_id": skewed_key(7, 40),
            "location_id": choice([1, 1, 1, 2, 3]),
            "channel": choice(["pos", "pos", "pos", "ecommerce", "POS", "pos ", "all"]),
            "status": choice(["paid", "paid", "Paid", "draft"]),
            "salesperson_id": choice([None, 4]),
            "subtotal": choice([total, 3]),
            "total": total,
            "placed_at": str(placed_at),
            "created_at": str(placed_at + timedelta(days=choice([0, 0, 45]))),
            "updated_at": "2026-08-12 01:00",
        }

    def make_payment() -> dict:
        order = choice(orders[:2] if randint(1, 3) == 1 else orders)
        delay = timedelta(hours=choice([0, 1, 168]), microseconds=choice([-1, 0, 0, 1]))
        paid_at = str(datetime.fromisoformat(order["placed_at"]) + delay)
        return {
            "order_id": choice([order["id"]] * 9 + [9999]),
            "amount": choice([order["total"], "0.5"]),
            "status": choice(["paid", "paid", "paid", "failed"]),
            "paid_at": choice([paid_at] * 5 + [None]),
        }

    def make_feed_record(feed_id: int) -> dict:
        row = make_order(skewed_key(5, 30) * 30) | {
            "feed_id": feed_id,
            "updated_at": choice(
                ["2026-08-11 01:00", "2026-08-12 01:00", "2026-08-13 01:00"]
            ),
            "received_at": choice(
                ["2025-03-09 02:30", "2026-08-13 01:00", "2026-08-13 01:00:01"]
            ),
        }
        return row | ({choice(ORDERS.column_names): None} if randint(1, 5) == 1 else {})

    def make_stock_record(**fields: object) -> dict:
        return {
            "product_variant_id": skewed_key(3, 12),
            "location_id": choice([1, 1, 2]),
            **fields,
        }

    def make_item(order_id: int, variant_id: int) -> dict:
        fields = {
            "quantity": choice([1, 1, 2, 7, 0, -1]),
            "line_total": choice([3, "0.0001"]),
        }
        return {"order_id": order_id, "product_variant_id": variant_id, **fields}

    names = [
        "Vela",
        "vela",
        "Vela ",
        "Ca\N{COMBINING CEDILLA}a",
        "Ça",
        '3/4" nó',
        "%%",
        "",
        "a_b",
    ]
    orders = [make_order(order_id) for order_id in range(-2, 700)]
    feed = [make_feed_record(feed_id) for feed_id in range(150)]
    return {
        "categories": [
            {"id": n, "name": f"c{n % 14}", "parent_category_id": parent}
            for n, parent in enumerate(
                [None, 0, 1, 2, 3, 4, 5, 6, 7, 10, 11, 9, 11, 13, 99]
            )
        ],
        "products": [
            {
                "id": n,
                "name": choice(["Remo", choice(names), f"p{n}"]),
                "description": choice([None, "", "leve e forte"]),
                "brand_id": randint(1, 2),
                "category_id": skewed_key(2, 15),
            }
            for n in range(-2, 90)
        ],
        "product_variants": [
            {"id": n, "product_id": n % 95 - 2} for n in range(-1, 110)
        ],
        "sales_orders": orders,
        "order_items": [
            make_item(skewed_key(9, 710), skewed_key(3, 60)) for _ in range(1800)
        ]
        + [make_item(9, variant_id) for variant_id in range(60, 75)]
        + [make_item(randint(1, 700), variant_id) for variant_id in range(70, 80)]
        + [
            make_item(n, variant_id)
            for n in range(9, 19)
            for variant_id in (20, 21, 22, 23, 24)
        ],
        "customers": [
            {
                "id": 60 - n,
                "tax_id": choice([f"0{n // 2}", f"0.{n // 2}-", f"{n // 2}", "n/d"]),
                "phone": choice([f"({(n + 1) // 2})", f"{(n + 1) // 2}", "", None]),
                "email": choice(
                    [f"u{n % 25}@shop.example", f" U{n % 25}@SHOP.example ", "-", None]
                ),
            }
            for n in range(64)
        ],
        "payments": [make_payment() for _ in range(600)],
        "stock_movements": [
            make_stock_record(
                quantity=choice([-2, -1, "-0.5", 0, "0.5", 1, 2]),
                occurred_at=str(random_timestamp(2025)),
            )
            for _ in range(500)
        ],
        "stock_levels": [
            make_stock_record(
                quantity_on_hand=choice([-1, 0, "0.5", 40]),
                updated_at=f"2026-0{randint(1, 2)}-01",
            )
            for _ in range(40)
        ],
        "order_feed": feed + feed[:20] + feed[3:4] * 80,
        "outlet_movements": [
            make_stock_record(
                movement_type=kind,
                quantity=units,
                occurred_at=str(random_timestamp(2025)),
            )
            for kind, units in [
                ("sale", -1),
                ("sale", "-0.5"),
                ("purchase", 2),
                ("count", 0),
            ]
            * 99
        ],
        "marketplace_items": [
            {
                "basket_id": n // 3,
                "product_variant_id": n % 60,
                "quantity": choice([-1, 0, 1, 1, 2]),
            }
            for n in range(600)
        ],
        **make_archive_tables(make_edge_case_exports()),
    }


def make_edge_case_exports() -> dict[int, dict[str, list[str]]]:
    """Build five exports: valid, a later snapshot, malformed, without tables, and repaired."""
    spreadsheet_lines = [
        ' ID ,"a ""b"",\nc",,2 x,Tax ID,margin,when,id,order_id',
        "1,yes,.5,2024-1-5,9223372036854775807,1,1/2/2024 3:4:5,a,1",
        '1,\xa0F\t,1e3,25/12/2024,-9223372036854775808,02,2024-02-29T23:59:59,"b\r\n",2',
        '2,0,+7,"", 3 ,"",,NULL,2',
    ]
    valid_orders = [
        make_order_record(n, total=f"{n}.00005", customer_id=n % 3 + 2)
        for n in range(1, 30)
    ]
    malformed_orders = [
        make_order_record("07"),
        make_order_record(7),
        make_order_record(8) + ",",
        make_order_record(8, total="1e14"),
        make_order_record(8, created_at="2026-08-12T0:0:0", total="-0.00005"),
        make_order_record(9, channel="", status='""'),
        make_order_record(10, order_number="é" * 256, placed_at="2025-02-29 10:00:00"),
        make_order_record(11, order_number=" " * 256),
        make_order_record(2**31, salesperson_id="4d"),
        make_order_record(" "),
        "12,short",
        " ",
        '""',
    ]
    sales_files = {
        "products.csv": ["id,name,category_id", "1,,"],
        "product_variants.csv": ["id,product_id", "1,1"],
        "order_items.csv": [
            "id,order_id,product_variant_id,quantity,line_total",
            "2,9,1,,",
        ],
    }
    return {
        1: {
            "orders.csv": [ORDERS_HEADER, *valid_orders],
            "Sheet [1] {a} 9:30.csv": spreadsheet_lines,
            "_pairs 100%.csv": ["x,y,z", "1,a,1", "1,b,2", "2,a,3", "2, b ,4"],
            "notes.csv": ["note", "#1", "\\", " ", '"' + "long, " * 500 + '"', "#1"],
            "empty.csv": ["id,name"],
            **sales_files,
            "old/orders.csv": ["id", "1"],
            "orders.CSV": ["id", "1"],
        },
        2: {
            "orders.csv": [
                ORDERS_HEADER,
                *valid_orders[4:],
                make_order_record(" 2", status='"a,\n""b"""'),
            ],
            "_pairs 100%.csv": ["y,x,z", '1,"b",2', "2,b,4", "2,a,5", "3,c,6"],
            **sales_files,
        },
        3: {
            "orders.csv": [ORDERS_HEADER, *malformed_orders],
            "clash.csv": ["a b,A-B", "1,2"],
        },
        5: {"readme.txt": ["nothing to load"]},
        8: {"empty.csv": ["id,name,extra", "1,x"]},
    }
