"""Item co-occurrence counts: the number of groups (buyers or baskets) that two items share.

This is the product of the sparse group-by-item matrix with its own transpose, computed as a block
matrix multiplication. Items are hashed into blocks, and each pair of blocks is one tile of bounded
size. A group is sent to each relevant tile as two short arrays (strips), so an item is shuffled at
most once per block. Pairs are generated and counted in batches inside the task, which allows fewer,
larger blocks. Both large groups and popular items are distributed across many tiles.

A skewed group, such as a walk-in account that has bought the whole catalogue, would still pair
every item with every other. When the result does not need all those pairs, the heaviest groups are
therefore excluded from the tiles. Each item stores a bitmask of its heavy groups, whose
contribution to a count is the popcount of the two masks' AND. No group is capped or dropped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    bit_or,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillwise.operators.kernels import PairSelection, count_tiles
from tillwise.operators.ranking import get_top_k_per_group
from tillwise.sources.scratch import materialize

# Groups with more items than this are heavy; up to MAX_HEAVY_GROUPS are excluded from the tiles.
HEAVY_GROUP_ITEMS = 1_000
MAX_HEAVY_GROUPS = 63

# Masks are compared pairwise, so heavy groups are limited to yield about this many distinct masks.
MAX_MASKS = 1_500

# If no group in the tiles has more items than this, each group is collected into a single row.
MAX_GATHERED_ITEMS = 100_000

# Two items in more groups than this could skew their tile, so their strip pairs are pre-aggregated.
POPULAR_ITEM_GROUPS = 250_000

# Target range for the number of pairs per tile. Beyond MAX_TASKS tiles, tiles share tasks.
MIN_TILE_PAIRS = 500_000
MAX_TILE_PAIRS = 4_000_000
MAX_TASKS = 200_000

# Each additional block shuffles the rows once more, so a tile may exceed its pair limit by a factor
# of up to MAX_TILE_STRETCH as long as its blocks stay within MAX_BLOCK_ROWS.
MAX_BLOCK_ROWS = 4_000_000
MAX_TILE_STRETCH = 32

# Groups sampled per item signature. A pair with cosine 0.25 shares at least four on average.
SIGNATURE_SIZE = 64


@dataclass(frozen=True)
class _InteractionMatrix:
    """``items`` is (item, support, mask); ``light`` repeats those rows for each light ``group``."""

    items: DataFrame
    light: DataFrame
    mask_bits: int
    blocks: int
    has_popular_pair: bool
    widest_group: int


def cosine(shared: str, support_a: str, support_b: str) -> Column:
    """Return the cosine similarity of two binary vectors from their overlap and supports."""
    return col(shared) / sqrt(col(support_a).cast("double") * col(support_b))


def meets_cosine_threshold(
    shared: str, support_a: str, support_b: str, threshold: float
) -> Column:
    """Test ``cosine >= threshold`` in integer arithmetic so that a pair on the boundary passes."""
    numerator, denominator = (Fraction(str(threshold)) ** 2).as_integer_ratio()
    decimal_type = "decimal(19,0)"
    return (
        col(shared).cast(decimal_type) * col(shared) * denominator
        >= col(support_a).cast(decimal_type) * col(support_b) * numerator
    )


def neighbour_sort_order() -> list[Column]:
    """Return the neighbour sort keys, using a single division of integers so equal cosines tie."""
    return [(col("shared") * col("shared") / col("support_b")).desc(), col("item_b")]


def count_overlaps(
    memberships: DataFrame, group: str, item: str, min_shared: int = 1
) -> DataFrame:
    """Return every pair ``item_a < item_b`` that co-occurs in at least ``min_shared`` groups.

    ``memberships`` must be unique on (group, item) and is read several times, so materialize it.
    The result has the ``shared`` count and each item's group count, ``support_a``/``support_b``.
    """
    # With fewer heavy groups than min_shared, every qualifying pair also shares a light group.
    matrix = _build_matrix(
        memberships, group, item, min_shared, max_heavy=min_shared - 1
    )
    return _normalize_pair_order(
        _count_all_pairs(matrix, PairSelection(min_shared=min_shared))
    )


def nearest(memberships: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each ``item_a`` by positive cosine."""
    matrix = _build_matrix(memberships, group, item, 1, MAX_HEAVY_GROUPS)
    pairs = _count_all_pairs(matrix, PairSelection(nearest=k))
    top_k = get_top_k_per_group(
        symmetrize_pairs(pairs), ["item_a"], neighbour_sort_order(), k
    )
    return (
        merge_neighbours(top_k, _find_heavy_neighbours(matrix, k), k)
        if matrix.mask_bits
        else top_k
    )


def merge_neighbours(existing: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge and re-rank two neighbour lists, keeping the higher counts for duplicate pairs."""
    count_cols = ["support_a", "support_b", "shared"]
    merged = (
        existing.select("item_a", "item_b", *count_cols)
        .union(candidates.select("item_a", "item_b", *count_cols))
        .where("item_a != item_b")
        .groupBy("item_a", "item_b")
        .agg(*(F.max(name).alias(name) for name in count_cols))
    )
    return get_top_k_per_group(merged, ["item_a"], neighbour_sort_order(), k)


def count_incremental_overlaps(
    existing: DataFrame, added: DataFrame, group: str, item: str
) -> DataFrame:
    """Count the ``shared`` groups that each pair ``item_a < item_b`` gains from new memberships.

    ``existing`` holds the previous memberships of the groups in ``added``. Only pairs with a new
    member are generated, so the cost scales with the increment.
    """
    new = _standardize_columns(added, group, item)
    old = _standardize_columns(existing, group, item)
    affected = materialize(
        new.selectExpr("*", "true AS is_new").union(old.selectExpr("*", "false"))
    )
    pair_counts = affected.groupBy("group").agg(
        (count_if("is_new") * F.count("*")).alias("pairs")
    )
    num_blocks = _choose_block_count(
        affected, pair_counts.agg(F.sum("pairs")).first()[0] or 0
    )

    def build_strips_where(condition: str) -> DataFrame:
        rows = affected.where(condition).selectExpr("*", "0L AS support", "0L AS mask")
        return _build_strips(rows.drop("is_new"), num_blocks)

    # A pair gains a group if its first item is new to the group, or if only its second item is.
    new_strips = build_strips_where("is_new")
    strip_pairs = _join_strips(new_strips, build_strips_where("true")).union(
        _join_strips(build_strips_where("NOT is_new"), new_strips)
    )
    return _normalize_pair_order(_count(strip_pairs, num_blocks, PairSelection())).drop(
        "support_a", "support_b"
    )


def find_similar_pairs(
    memberships: DataFrame,
    group: str,
    item: str,
    threshold: float,
    min_support: int,
    signature_size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Find nearly all pairs with cosine >= ``threshold``, with exact counts and no false positives.

    Candidates are generated from :func:`sample_signatures` only, so this step scales with the
    number of items rather than groups. Pairs with enough signature overlap are then counted exactly
    in the tile that found them, so no candidate is shuffled.
    """
    min_shared = math.ceil(threshold * min_support)
    matrix = _build_matrix(
        memberships, group, item, min_support, max_heavy=min_shared - 1
    )
    flagged = replace(
        matrix, light=matrix.light.withColumn("signed", _in_signature(signature_size))
    )
    candidates = _count_all_pairs(
        flagged, PairSelection(min_cosine=threshold, signature_size=signature_size)
    )
    similar_pairs = candidates.where(
        meets_cosine_threshold("shared", "support_a", "support_b", threshold)
    )
    return _normalize_pair_order(similar_pairs)


def sample_signatures(df: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Sample about ``size`` (group, item, support) rows per item, keeping the lowest group hashes.

    As in a theta sketch, sampling is coordinated across items, so a pair is sampled at the rate of
    its more popular item.
    """
    return df.where(_in_signature(size))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return every pair in both directions, (a, b) and (b, a)."""
    return pairs.select(
        inline(array(_directed_pair_struct("a", "b"), _directed_pair_struct("b", "a"))),
        "shared",
    )


def find_heavy_groups(
    memberships: DataFrame, group: str, limit: int = MAX_HEAVY_GROUPS
) -> tuple[list, float, int]:
    """Return up to ``limit`` heavy groups, and the pair count and maximum size of the rest."""
    observation = Observation()
    largest_groups = (
        memberships.groupBy(group)
        .agg(F.count("*").alias("size"))
        .observe(observation, expr("sum(size / 2 * size) AS pairs"))
        .orderBy(desc("size"), group)
        .take(MAX_HEAVY_GROUPS + 1)
    )
    eligible = largest_groups[:MAX_HEAVY_GROUPS]
    heavy_sizes = {
        key: size for key, size in eligible[:limit] if size > HEAVY_GROUP_ITEMS
    }
    total_pairs = observation.get["pairs"] if largest_groups else 0
    max_light_size = max(
        (size for _, size in largest_groups[len(heavy_sizes) :]), default=0
    )
    return (
        list(heavy_sizes),
        total_pairs - sum(size**2 / 2 for size in heavy_sizes.values()),
        max_light_size,
    )


def heavy_group_bit(group: str, heavy_groups: Sequence) -> Column:
    """Return the mask bit for a row's group, or 0 for a light group."""
    bit = lit(0).cast("long")
    for position, key in enumerate(heavy_groups):
        bit = when(col(group) == key, 1 << position).otherwise(bit)
    return bit


def _build_matrix(
    memberships: DataFrame, group: str, item: str, min_support: int, max_heavy: int
) -> _InteractionMatrix:
    rows = _standardize_columns(memberships, group, item)
    heavy_groups, pair_count, max_light_size = find_heavy_groups(
        rows, "group", max_heavy
    )
    items = materialize(
        rows.groupBy("item")
        .agg(
            F.count("*").alias("support"),
            bit_or(heavy_group_bit("group", heavy_groups)).alias("mask"),
        )
        .where(col("support") >= min_support)
    )
    if 2 ** len(heavy_groups) > MAX_MASKS:
        truncated_masks = [
            expr(f"mask & {2**bits - 1}L") for bits in range(len(heavy_groups) + 1)
        ]
        mask_counts = (
            items.select("mask")
            .distinct()
            .agg(*map(approx_count_distinct, truncated_masks))
            .first()
        )
        bits = max(bits for bits, count in enumerate(mask_counts) if count <= MAX_MASKS)
        heavy_groups, pair_count, max_light_size = find_heavy_groups(
            rows, "group", bits
        )
        items = items.withColumn("mask", truncated_masks[bits])
    light_rows = rows.where(heavy_group_bit("group", heavy_groups) == 0).join(
        items, "item"
    )
    popular_items = items.where(col("support") > POPULAR_ITEM_GROUPS)
    has_popular_pair = pair_count > POPULAR_ITEM_GROUPS and popular_items.count() > 1
    num_blocks = _choose_block_count(rows, pair_count)
    return _InteractionMatrix(
        items,
        light_rows,
        len(heavy_groups),
        num_blocks,
        has_popular_pair,
        max_light_size,
    )


def _in_signature(size: int) -> Column:
    return pmod(xxhash64("group"), lit(2**50)) / 2**50 * col("support") < size


def _choose_block_count(df: DataFrame, pair_count: float) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_tiles = max(2, min(cores, pair_count / MIN_TILE_PAIRS))
    num_tiles = pair_count / MAX_TILE_PAIRS
    if num_tiles > min_tiles:
        tiles_at_row_limit = (df.count() / MAX_BLOCK_ROWS) ** 2 / 2
        num_tiles = min(
            num_tiles, max(tiles_at_row_limit, num_tiles / MAX_TILE_STRETCH)
        )
    return round(math.sqrt(2 * max(min_tiles, num_tiles)))


def _build_strips(
    df: DataFrame, num_blocks: int, by: Sequence[str] = ("group", "block")
) -> DataFrame:
    """Collect items into one strip per (group, block), partitioned ``by`` both or by group only."""
    block = pmod(xxhash64("item"), lit(num_blocks)).cast("int")
    # Skip map-side aggregation: strips are short and their rows scattered, so it saves nothing.
    partitioned = df.withColumn("block", block).repartition(*by)
    entry = struct(*df.drop("group").columns)
    return partitioned.groupBy("group", "block").agg(collect_list(entry))


def _join_strips(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Join ``left`` and ``right`` strips on group, or self-join ``left`` if ``right`` is None."""
    left = left.toDF("group", "block_a", "a")
    if right is None:
        joined = (
            left.where(isnotnull("group"))
            .groupBy("group")
            .agg(collect_list(struct("block_a", "a")).alias("strips"))
            .selectExpr("strips", "inline(strips)")
            .selectExpr("block_a", "a", "inline(strips) AS (block_b, b)")
        )
    else:
        joined = left.join(right.toDF("group", "block_b", "b"), "group")
    return joined.selectExpr("block_a", "block_b", "a", "b", "1L AS copies")


def _self_join_strips(matrix: _InteractionMatrix) -> DataFrame:
    """Pair the strips within each group, with no extra shuffle if every group fits in one row."""
    if matrix.widest_group > MAX_GATHERED_ITEMS:
        strips = _build_strips(matrix.light, matrix.blocks)
        return _join_strips(strips, strips)
    return _join_strips(_build_strips(matrix.light, matrix.blocks, by=["group"]))


def _count_all_pairs(matrix: _InteractionMatrix, selection: PairSelection) -> DataFrame:
    strip_pairs = _self_join_strips(matrix).where("block_a != block_b OR size(a) > 1")
    if matrix.has_popular_pair:
        is_popular = (
            least(array_min("a.support"), array_min("b.support")) > POPULAR_ITEM_GROUPS
        )
        pre_aggregated = (
            strip_pairs.where(is_popular)
            .groupBy("block_a", "block_b", "a", "b")
            .count()
        )
        strip_pairs = strip_pairs.where(~is_popular).union(pre_aggregated)
    return _count(strip_pairs, matrix.blocks, selection)


def _count(
    strip_pairs: DataFrame, num_blocks: int, selection: PairSelection
) -> DataFrame:
    """Partition strip pairs by tile and count them. By symmetry, the upper triangle is enough."""
    tile_expr = "shiftright(block_b * (block_b + 1L), 1) + block_a AS tile"
    item_type = (
        strip_pairs.schema["a"].dataType.elementType["item"].dataType.simpleString()
    )
    num_tiles = math.comb(num_blocks + 1, 2)
    partitioned = (
        strip_pairs.where("block_a <= block_b")
        .selectExpr(tile_expr, "block_a = block_b AS diagonal", "a", "b", "copies")
        .repartitionById(min(num_tiles, MAX_TASKS), expr(f"int(tile % {MAX_TASKS})"))
    )
    return (
        partitioned.sortWithinPartitions("tile")
        if num_tiles > MAX_TASKS
        else partitioned
    ).mapInArrow(
        partial(count_tiles, selection=selection, buffer=MAX_TILE_PAIRS),
        f"item_a {item_type}, item_b {item_type}, support_a bigint, support_b bigint, shared bigint",
    )


def _find_heavy_neighbours(matrix: _InteractionMatrix, k: int) -> DataFrame:
    """Find each item's top neighbours based on heavy groups alone.

    Items with the same mask have the same overlap, so the one with the lowest support is nearest.
    Each of up to about ``MAX_MASKS`` masks thus needs only ``k + 1`` representatives. Any neighbour
    that shares no light group with an item is among the top-ranked representatives for its mask.
    """
    bits = lit([1 << position for position in range(matrix.mask_bits)])
    exploded_bits = explode(
        F.filter(bits, lambda bit: bit.bitwiseAND(col("mask")) != 0)
    )
    representatives = get_top_k_per_group(
        matrix.items, ["mask"], ["support", "item"], k + 1
    ).select(
        col("item").alias("item_b"),
        col("support").alias("support_b"),
        exploded_bits.alias("bit"),
    )
    scored = (
        matrix.items.select("mask")
        .distinct()
        .withColumn("bit", exploded_bits)
        .join(representatives, "bit")
        .groupBy("mask", "item_b", "support_b")
        .agg(F.count("*").alias("shared"))
    )
    # Safe to broadcast: at most k + 1 rows for each of about MAX_MASKS masks at any catalogue size.
    top_per_mask = get_top_k_per_group(scored, ["mask"], neighbour_sort_order(), k + 1)
    return matrix.items.toDF("item_a", "support_a", "mask").join(
        broadcast(top_per_mask), "mask"
    )


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    def build_swap_expr(prefix: str, side: str, other_side: str) -> str:
        return f"if(item_a < item_b, {prefix}_{side}, {prefix}_{other_side}) AS {prefix}_{side}"

    exprs = [
        build_swap_expr(prefix, *order)
        for prefix in ("item", "support")
        for order in ("ab", "ba")
    ]
    return pairs.selectExpr(*exprs, "shared")


def _directed_pair_struct(source: str, target: str) -> Column:
    return expr(
        f"struct(item_{source} AS item_a, support_{source} AS support_a,"
        f" item_{target} AS item_b, support_{target} AS support_b)"
    )


def _standardize_columns(memberships: DataFrame, group: str, item: str) -> DataFrame:
    return memberships.select(group, item).toDF("group", "item")
