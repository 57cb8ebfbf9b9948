"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each source gets a target word count and is repeated in full as many times as fit in that target.
To fill the remainder, its documents are ranked by random odds divided by inclusion odds and sampled
in rank order until the remaining word count is reached. The cutoff rank is stored per source, so
each row can be selected independently and the text never has to be shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.corpus import row_as_struct, words
from tillwise.llm.prefix_sums import with_exclusive_prefix_sums
from tillwise.sources.scratch import create_literal_df, materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The total budget
    is ``volume`` times the corpus word count, and each source is capped at ``max_repeats`` times
    its own word count. After the full copies, a document's inclusion probability is proportional
    to ``preference`` applied to its size. The default down-weights very short documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 2
    preference: Callable[[Column], Column] = log1p
    seed: int = 0


def sample_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row the mix contains.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and ``taken`` (the sampled word count). Rows with the same id and text have the same
    rank and are included or excluded together. Texts are never truncated, so a source may miss its
    target by half the words at the cutoff rank. Null is treated as a regular source. A null text or
    one without words has size 0, and a source with only such texts has target 0 and no copies.
    Results are deterministic regardless of partitioning. Extra columns are ignored, and empty input
    produces empty output.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(config)))
    sampled = _with_copies(doc_sizes, _build_sampling_plan(doc_sizes, config), config)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return sampled.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row with all its columns, repeated as determined by :func:`sample_mix`."""
    plan = _build_sampling_plan(
        materialize(docs.select(*_sampling_columns(config))), config
    )
    sampled = _with_copies(
        docs.select(row_as_struct(), *_sampling_columns(config)), plan, config
    )
    exploded_copies = explode(array_repeat(lit(0), "copies"))
    return sampled.withColumn("copy", exploded_copies).select("document.*")


def compute_source_targets(
    sources: DataFrame, volume: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with ``source_size`` and ``weight`` columns.

    Uses water-filling: budget above a source's cap is redistributed by weight until all uncapped
    sources get the same number of words per unit of weight. With sources ordered by when they reach
    their cap, that rate is the maximum ratio of remaining words to remaining weight.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * max_repeats
    total_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    active_sources = sources.where(weight > 0).withColumn("runs_out", cap / weight)
    cumulative = with_exclusive_prefix_sums(
        active_sources, [], ["runs_out"], given=cap, served=weight
    )
    remaining_words = lit(total_words) * volume - col("given")
    remaining_weight = lit(total_weight) - col("served")
    words_per_weight = cumulative.agg(
        F.max(try_divide(remaining_words, remaining_weight))
    ).first()[0]
    return sources.withColumn("target", least(cap, weight * (words_per_weight or 0.0)))


def _sampling_columns(config: MixConfig) -> list[Column]:
    hash_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12)
    size = F.size(words("text")).cast("long")
    return [
        col("source"),
        size.alias("size"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    ]


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, number of full copies and cutoff rank for an extra copy."""
    size = col("size")
    source_size = col("source_size")
    sources = doc_sizes.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        # Sum as decimals so the total does not depend on row order.
        F.sum((size * config.preference(size)).cast("decimal(28,6)"))
        .cast("double")
        .alias("mass"),
    )
    weighted = materialize(_with_weights(materialize(sources), config.weights))
    plan = materialize(
        compute_source_targets(weighted, config.volume, config.max_repeats)
        .withColumn("whole", zeroifnull(floor(try_divide("target", source_size))))
        .withColumn("missing", col("target") - col("whole") * source_size)
    )
    ranks = (
        _join_sources(doc_sizes, plan)
        .groupBy("source", "missing", _sampling_rank(config).alias("rank"))
        .agg(F.sum(size).alias("size"))
        .dropna(subset="rank")
    )
    cutoff_ranks = (
        with_exclusive_prefix_sums(ranks, ["source"], ["rank"], before=size)
        .where(col("before") + size / 2 <= col("missing"))
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    return materialize(_join_sources(plan, cutoff_ranks))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if is_mapping:
        schema = "source string, weight double"
        weights_df = create_literal_df(
            sources.sparkSession, zip(weights, values), schema
        )
        return _join_sources(sources, weights_df).fillna({"weight": 0.0})
    flagged = sources.withColumn("is_null", col("source").isNull())
    numbered = with_exclusive_prefix_sums(
        flagged, [], ["is_null", "source"], number=lit(1)
    )
    weight = lit(values)[(col("number") % len(values)).cast("int")]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _join_sources(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    right_df = per_source_df.withColumnRenamed("source", "its_source")
    join_condition = col("source").eqNullSafe(col("its_source"))
    return df.join(right_df, join_condition, "left").drop("its_source")


def _sampling_rank(config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds: 0 if always sampled, null if never sampled."""
    prob = try_divide(col("missing") * config.preference(col("size")), "mass")
    draw = col("draw")
    return when(prob >= 1, 0.0).when(
        prob > 0, (draw / (1 - draw)) / (prob / (1 - prob))
    )


def _with_copies(df: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    extra_copy = when(_sampling_rank(config) <= col("last_rank"), 1).otherwise(0)
    return _join_sources(df, plan).withColumn(
        "copies", (col("whole") + extra_copy).cast("int")
    )
