"""Tests for cell value parsing, compared against an independent pure-Python implementation."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tillwise.functions import spellings
from tillwise.functions.text import WHITE_SPACE, normalize_identifier, identifier_of
from tillwise.sources.scratch import create_literal_df

# Hand-picked valid and invalid values at the boundary of each parsing rule.
EDGE_CASES = [
    *"true YES t 1 0 F no y n 01 +1 -0 007 4d 1,5 1_000 nan inf NULL ٣".split(),
    *". - e3 1e .5 2. 2.e1".split(),
    *"2147483647 2147483648 -2147483648 9223372036854775807 9223372036854775808".split(),
    *"0.00005 -0.00005 0.000049999 99999999999999.99994 99999999999999.99995 1e13 1e14".split(),
    *"1.5E-3 1e400 0e400 1e-400 1e-99999999999 1e99999999999 1e+0002".split(),
    *"2024-1-5 25/12/2024 2024-02-29 2023-02-29 31/4/2024 0000-01-01 1582-10-10 24-1-5".split(),
    *[
        "2024-01-05T1:2:3",
        "5/1/2024 23:59:59",
        "5/1/2024T01:02:03",
        "2024-01-05 24:00:00",
    ],
    *[
        "2024-01-05 01:02:60",
        "2024-01-05  01:02:03",
        "2024-01-05 01:02:03.5",
        "2024-01-05 01:02",
    ],
    *[
        "",
        " \t\xa0",
        "\N{EM SPACE}7\n",
        "7\n8",
        "\N{ZERO WIDTH SPACE}7",
        "0" * 60 + "1.5",
    ],
]

NEAR_MISSES = st.one_of(
    st.text("0123456789+-.eE ", max_size=7),
    st.from_regex(
        r"20[0-9]{2}-1?[0-9]-[0-3]?[0-9]([ T][0-2]?[0-9](:[0-6]?[0-9]){2})?",
        fullmatch=True,
    ),
    st.from_regex(
        r"[0-3]?[0-9]/1?[0-9]/[0-9]{4}( [0-2][0-9]:[0-6][0-9]:[0-6]0)?", fullmatch=True
    ),
)


def moment(text: str, *formats: str) -> datetime | None:
    for fmt in formats if text.isascii() and "  " not in text else ():
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def amount(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    in_range = Decimal(text).copy_abs() < Decimal("99999999999999.99995")
    return (
        Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP) if in_range else None
    )


def reference_parse(cell: str) -> tuple:
    text = cell.strip(WHITE_SPACE)
    int_value = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else 2**64
    parsed_date = moment(text, "%Y-%m-%d", "%d/%m/%Y")
    bool_literals = dict(
        zip("true yes t 1 false no f 0".split(), [True] * 4 + [False] * 4)
    )
    return (
        bool_literals.get(text.lower()),
        int_value if -(2**31) <= int_value < 2**31 else None,
        int_value if -(2**63) <= int_value < 2**63 else None,
        amount(text),
        parsed_date and parsed_date.date(),
        moment(text, "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%d/%m/%Y %H:%M:%S"),
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(cells=st.lists(NEAR_MISSES, min_size=30, max_size=60))
@example(cells=EDGE_CASES)
def test_cell_parsing_matches_python_reference(spark, cells):
    type_names = ("boolean", "int", "bigint", "amount", "date", "timestamp")
    parsed_df = (
        create_literal_df(spark, [(cell,) for cell in cells], "cell string")
        .selectExpr("cell", f"{spellings.trim_to_null('cell')} AS text")
        .selectExpr(
            "cell",
            *(
                getattr(spellings, f"as_{type_name}")("text")
                for type_name in type_names
            ),
        )
    )
    for cell, *values in parsed_df.collect():
        assert tuple(values) == reference_parse(cell), repr(cell)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("Preço Médio (R$)", "preço_médio_r"),
        ("2024 sales", "col_2024_sales"),
        ("__a--b__", "a_b"),
        ("%%", "col"),
        ("Ca\N{COMBINING TILDE}o 📦", "ca_o"),
    ],
)
def test_identifier_normalization_is_idempotent_and_matches_in_spark_and_python(
    spark, name, expected
):
    names_df = create_literal_df(spark, [(name,), (expected,)], "name string")
    assert [
        row[0] for row in names_df.select(normalize_identifier("name")).collect()
    ] == [expected] * 2
    assert identifier_of(name) == identifier_of(expected) == expected
