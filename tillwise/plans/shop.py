"""Accessors for one retailer's tables, under the names used by the jobs."""

from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.sales import sales_lines
from tillwise.sources.erp import read_table


class Shop:
    """Lazily loads tables from ``data_dir``; ``table`` looks up any table by its ERP name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.table = cache(partial(read_table, spark, data_dir))

    @property
    def orders(self) -> DataFrame:
        return self.table("sales_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def variants(self) -> DataFrame:
        return self.table("product_variants")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def sales_tables(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return self.orders, self.items, self.variants, self.products

    @cached_property
    def lines(self) -> DataFrame:
        return sales_lines(*self.sales_tables)
