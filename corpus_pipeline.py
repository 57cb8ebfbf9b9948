"""Pipeline that turns raw documents into packed training sequences.

Every stage except the last preserves its input columns, regardless of their names. Each stage's
output is written as Parquet to the cluster's shared storage and read back by the next stage, so
losing an executor only requires rerunning its tasks. Empty input yields empty output at each stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import jobs
from tillwise.llm.corpus import read_documents, read_trusted_ids
from tillwise.llm.mixing import mix_sources
from tillwise.llm.packing import bucket_sequences
from tillwise.llm.quality import fit_likelihood_ratios, filter_by_quality
from tillwise.llm.secret_scan import redact_secrets
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.sources.scratch import allocate_scratch_dir, short_lived_scratch
from tillwise.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the trusted documents."""
    return filter_by_quality(
        docs, fit_likelihood_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group: the lowest id, even if that row is duplicated."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No rows are dropped; clean rows are unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Down- or upsample each source (including null) to its target size. Copies keep their id."""
    return mix_sources(docs, jobs.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into token id sequences of power-of-two length."""
    return bucket_sequences(jobs.pieces_with_checksums(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table in ``sf_dir``.

    Once a stage's output is written, its scratch data and the previous stage's output are deleted
    so copies of the corpus do not accumulate. The final output is kept until the application exits.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = allocate_scratch_dir(spark, name)
        with short_lived_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_dir.path)
        if previous_dir is not None:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(stage_dir.pattern)
        previous_dir = stage_dir
    return docs


def publish(
    spark: SparkSession, sf_dir: str, output_dir: str, start_at: str | None = None
) -> DataFrame:
    """Like :func:`run`, but save each output in ``output_dir`` as a table named after its stage.

    Tables are published atomically. To resume after a failure or rerun a modified stage, pass its
    name as ``start_at``: it reads the preceding stage's table, and earlier stages are skipped.
    """
    warehouse = Warehouse(spark, output_dir)
    names = [name for name, _ in STAGES]
    if start_at is not None and start_at not in names:
        raise ValueError(
            f"there is no stage {start_at}; the stages: {', '.join(names)}"
        )
    start_index = names.index(start_at) if start_at else 0
    docs = (
        warehouse.read(names[start_index - 1])
        if start_index
        else read_documents(spark, sf_dir)
    )
    for name, stage in STAGES[start_index:]:
        with short_lived_scratch():
            docs = warehouse.publish(name, stage(spark, docs, sf_dir))
    return docs
