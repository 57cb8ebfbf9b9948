"""Expose a warehouse's current tables as temporary views for ad hoc SQL."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import map_concurrently
from tillwise.sources.warehouse import Warehouse


class UnknownTableError(LookupError):
    """Raised when a query references a table that does not exist in the warehouse."""


def register_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register each table as a temporary view in the warehouse's session and return them by name.

    All views are pinned to the same committed snapshot until this function is called again.
    """
    snapshot = warehouse.snapshot()
    names = snapshot.table_names
    tables = dict(zip(names, map_concurrently(warehouse.spark, snapshot.read, names)))
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name}`")
    return tables


def run_sql(spark: SparkSession, target: str, query: str) -> DataFrame:
    """Run a SQL query against the latest snapshot of the warehouse at ``target``.

    The query runs in an isolated session, so it cannot see or overwrite existing temporary views.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    tables = register_views(Warehouse(session, target))
    try:
        return session.sql(query)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        missing = error.getMessageParameters()["relationName"]
        available = ", ".join(tables) or "none"
        raise UnknownTableError(
            f"{target} has no table {missing}; its tables: {available}"
        ) from None
