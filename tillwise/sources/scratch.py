"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.filesystem import Location, OwnedLocation

_application_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dirs: ContextVar[list[OwnedLocation]] = ContextVar("short_lived")


def allocate_scratch_dir(spark: SparkSession, prefix: str) -> OwnedLocation:
    """An unused path under ``spark.checkpoint.dir``, removed when the application ends."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_scratch_dirs:
        app_dir = Location(spark, checkpoint_dir).fresh_child("tillwise")
        app_dir.make_folder()
        app_dir.remove_at_exit()
        _application_scratch_dirs[checkpoint_dir] = app_dir.path
    scratch_dir = Location(
        spark, _application_scratch_dirs[checkpoint_dir]
    ).fresh_child(prefix)
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread allocated within the block."""
    scratch_dirs: list[OwnedLocation] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back, so it is computed only once.

    Besides truncating the lineage, the Parquet copy gives the planner accurate size statistics, so
    Spark broadcasts it only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    scratch_dir = allocate_scratch_dir(df.sparkSession, "step")
    df.write.parquet(scratch_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.pattern)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local metadata rows, with a size known to the planner."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
