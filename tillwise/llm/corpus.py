"""Corpus table readers and the word tokenization shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
)

from tillwise.sources.filesystem import Location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A table under this size may be a single row group, which would be processed on a single core.
SMALL_CORPUS_BYTES = 24 * 2**20


def table_location(spark: SparkSession, data_dir: str, table: str) -> Location:
    return Location(spark, data_dir) / f"{table}.parquet"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is too small to split."""
    location = table_location(spark, data_dir, "documents")
    docs = spark.read.parquet(location.pattern)
    if location.size() < SMALL_CORPUS_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document marked as high quality in the ``labels`` table."""
    labels = spark.read.parquet(table_location(spark, data_dir, "labels").pattern)
    return labels.where(col("quality") == 1).select("doc_id")


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single character avoids the regex engine and takes half the time.
    return array_remove(
        split(regexp_replace(coalesce_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def row_as_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid column name collisions."""
    return struct("*").alias("document")
