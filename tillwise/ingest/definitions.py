"""Table definitions, produced by schema inference and enforced on load."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillwise.functions import spellings

VARCHAR_LENGTH = 255

VARCHAR = f"VARCHAR({VARCHAR_LENGTH})"
NUMERIC = "NUMERIC(18,4)"


class ColumnType(NamedTuple):
    """The Spark type for a SQL type, and its parser for trimmed text (``None`` for text types)."""

    spark_type: DataType
    read: Callable[[str], str] | None


SQL_TYPES = {
    "BOOLEAN": ColumnType(BooleanType(), spellings.as_boolean),
    "INTEGER": ColumnType(IntegerType(), spellings.as_int),
    "BIGINT": ColumnType(LongType(), spellings.as_bigint),
    NUMERIC: ColumnType(DecimalType(18, 4), spellings.as_amount),
    "DATE": ColumnType(DateType(), spellings.as_date),
    "TIMESTAMP": ColumnType(TimestampNTZType(), spellings.as_timestamp),
    VARCHAR: ColumnType(StringType(), None),
    "TEXT": ColumnType(StringType(), None),
}


class ColumnDefinition(NamedTuple):
    name: str
    sql_type: str
    nullable: bool = False
    is_key: bool = False

    @property
    def is_text(self) -> bool:
        return SQL_TYPES[self.sql_type].read is None

    @property
    def field(self) -> StructField:
        return StructField(self.name, SQL_TYPES[self.sql_type].spark_type)


@dataclass(frozen=True)
class TableDefinition:
    name: str
    columns: tuple[ColumnDefinition, ...]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> str | None:
        return next((column.name for column in self.columns if column.is_key), None)

    @property
    def schema(self) -> StructType:
        return StructType([column.field for column in self.columns])


ORDERS_FILE = "orders.csv"

ORDERS = TableDefinition(
    "orders",
    (
        ColumnDefinition("id", "BIGINT", is_key=True),
        ColumnDefinition("order_number", VARCHAR),
        ColumnDefinition("channel", VARCHAR),
        ColumnDefinition("customer_id", "BIGINT"),
        ColumnDefinition("salesperson_id", "BIGINT", nullable=True),
        ColumnDefinition("location_id", "BIGINT"),
        ColumnDefinition("status", VARCHAR),
        ColumnDefinition("subtotal", NUMERIC),
        ColumnDefinition("discount_amount", NUMERIC),
        ColumnDefinition("total", NUMERIC),
        ColumnDefinition("placed_at", "TIMESTAMP"),
        ColumnDefinition("created_at", "TIMESTAMP"),
        ColumnDefinition("updated_at", "TIMESTAMP"),
    ),
)


def build_table_definitions(profile: Iterable[Row]) -> dict[str, TableDefinition]:
    """Build table definitions, keyed by file name, from the collected profile of one export."""
    definitions = {}
    sorted_rows = sorted(profile, key=attrgetter("file_name", "ordinal"))
    for (file_name, table_name), rows in groupby(
        sorted_rows, attrgetter("file_name", "table_name")
    ):
        columns = tuple(
            ColumnDefinition(
                row.column_name, row.sql_type, row.nullable, row.is_primary_key
            )
            for row in rows
        )
        definitions[file_name] = TableDefinition(table_name, columns)
    return definitions
