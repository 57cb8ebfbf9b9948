"""Segment customers by category mix: the share of their order lines in each category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tillwise.operators.joins import join_summary
from tillwise.operators.ordered import add_running_aggregate, slice_hot_groups
from tillwise.sources.scratch import materialize, allocate_scratch_dir

NUM_SEGMENTS = 5

SEED = 7


def compute_customer_mixes(lines: DataFrame) -> DataFrame:
    """Compute each customer's ``line_count`` and ``mix``, a sorted array of (category_id, share)."""
    counts = sort_array(collect_list(struct("category_id", "count")))
    return (
        lines.groupBy("customer_id", "category_id")
        .count()
        .groupBy("customer_id")
        .agg(F.sum("count").alias("line_count"), counts.alias("counts"))
        .selectExpr(
            "customer_id",
            "line_count",
            "transform(counts, c -> struct(c.category_id, c.count / line_count AS share)) AS mix",
        )
    )


def assign_segments(mixes: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` from 0 to ``k - 1``. None is empty given at least ``k`` distinct mixes."""
    features_df = _with_feature_vectors(materialize(mixes))
    assignments = features_df.withColumn("segment", lit(0))
    # k-means fails on fewer than two distinct points.
    if features_df.agg(F.min(xxhash64("mix")) != F.max(xxhash64("mix"))).first()[0]:
        model = KMeans(k=k, seed=SEED, tol=1e-3, predictionCol="segment").fit(
            features_df
        )
        assignments = model.transform(features_df)
    return fill_empty_segments(materialize(assignments.drop("features")), k)


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return each segment's size and the mean share of every category its customers buy from."""
    sizes = assignments.groupBy("segment").agg(count("*").alias("segment_size"))
    return (
        assignments.select("segment", inline("mix"))
        .groupBy("segment", "category_id")
        .agg(F.sum("share").alias("shares"))
        .join(sizes, "segment")
        .selectExpr(
            "segment",
            "segment_size",
            "category_id",
            "shares / segment_size AS mean_share",
        )
    )


def compute_centroid_distances(
    assignments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the squared Euclidean distance from each customer's mix to its segment centroid."""
    # Start from the centroid's squared norm, then adjust for the categories the customer bought.
    squared_norms = profiles.groupBy("segment").agg(
        expr("sum(pow(mean_share, 2)) AS from_empty")
    )
    return (
        assignments.select("customer_id", "line_count", "segment", inline("mix"))
        .join(profiles, ["segment", "category_id"])
        .groupBy("customer_id", "line_count", "segment")
        .agg(expr("sum(share * (share - 2 * mean_share)) AS correction"))
        .join(broadcast(squared_norms), "segment")
        .selectExpr(
            "customer_id",
            "line_count",
            "segment",
            "greatest(round(from_empty + correction, 14), 0D) AS distance",
        )
    )


def _with_feature_vectors(mixes: DataFrame) -> DataFrame:
    """Add ``features``, the mix encoded as a sparse vector with one dimension per category."""
    shares = mixes.select("customer_id", "line_count", inline("mix"))
    categories = materialize(shares.select("category_id").distinct())
    sliced_categories = slice_hot_groups(categories, [], ["category_id"])
    category_indices = add_running_aggregate(
        sliced_categories, [], ["category_id"], "axis", "sum", lit(1)
    )
    entries = sort_array(collect_list(struct("category_id", "share", "axis")))
    # This struct is VectorUDT's storage format, so a Parquet round trip avoids a Python UDF.
    vector_sql = f"""struct(0Y AS type, {categories.count()} AS size,
        transform(entries.axis, axis -> int(axis - 1)) AS indices, entries.share AS values)"""
    mix_sql = "transform(entries, entry -> struct(entry.category_id, entry.share))"
    scratch_dir = allocate_scratch_dir(mixes.sparkSession, "vectors")
    (
        join_summary(shares, category_indices, "category_id")
        .groupBy("customer_id", "line_count")
        .agg(entries.alias("entries"))
        .selectExpr(
            "customer_id",
            "line_count",
            f"{mix_sql} AS mix",
            f"{vector_sql} AS features",
        )
        .write.parquet(scratch_dir.path)
    )
    schema = StructType([*mixes.schema, StructField("features", VectorUDT())])
    return mixes.sparkSession.read.schema(schema).parquet(scratch_dir.pattern)


def fill_empty_segments(assignments: DataFrame, k: int) -> DataFrame:
    """Fill each segment that k-means left empty with one mix from a segment that has several."""
    mix_hash = xxhash64("mix")
    while True:
        hash_ranges = (
            assignments.groupBy("segment")
            .agg(F.min(mix_hash), F.max(mix_hash))
            .collect()
        )
        empty_segments = set(range(k)) - {segment for segment, _, _ in hash_ranges}
        candidate_hashes = [
            max_hash for _, min_hash, max_hash in hash_ranges if min_hash != max_hash
        ]
        if not empty_segments or not candidate_hashes:
            return assignments
        new_segment = when(
            mix_hash == max(candidate_hashes), min(empty_segments)
        ).otherwise(col("segment"))
        assignments = assignments.withColumn("segment", new_segment)
