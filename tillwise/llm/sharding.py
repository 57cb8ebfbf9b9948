"""Change the number or sizes of a corpus's shards while moving as few bytes as possible.

A shard is a list of Parquet files, and a row's slot is its index within the shard. A minimum-cost
flow over the shard sizes determines how many bytes move between shards. Each transfer becomes a
block of consecutive slots, taken from the end of the old shard and appended to the new one. Only
files that lose rows are rewritten, without shuffling the text, and existing files are never
modified or deleted.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64
from pyspark.sql.types import StructType

from tillwise.llm.corpus import coalesce_empty, row_as_struct
from tillwise.llm.prefix_sums import with_exclusive_prefix_sums
from tillwise.llm.transfers import Costs, bytes_moved, plan_min_cost_transfers
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import create_literal_df, materialize

# Estimated per-row overhead in bytes, excluding the text.
ROW_BYTES = 16

# File and block lookup tables up to this size are broadcast: enough for about a million files.
MAX_BROADCAST_BYTES = 192 * 2**20


class ShardFile(NamedTuple):
    uri: str
    shard: int
    first_slot: int
    rows: int


class Block(NamedTuple):
    """A range of consecutive rows in an old shard and its starting slot in the new shard."""

    old_shard: int
    old_slot: int
    rows: int
    size: int
    new_shard: int
    new_slot: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus, described by its document schema and one entry per file."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def one_per_file(cls, spark: SparkSession, path: str) -> "Shards":
        """Create one shard per non-empty file of a plain Parquet table, ordered by path."""
        table = spark.read.parquet(
            Location(spark, path).pattern, recursiveFileLookup=True
        )
        row_counts = sorted(
            table.groupBy(_file_metadata(table).file_path).count().collect()
        )
        files = [
            ShardFile(uri, shard, 0, num_rows)
            for shard, (uri, num_rows) in enumerate(row_counts)
        ]
        return cls(spark, table.schema, files)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Shards":
        """Load a corpus from the manifest that :func:`reshard` wrote to ``path``."""
        manifest = json.loads((Location(spark, path) / "manifest.json").read_text())
        files = [ShardFile(*entry) for entry in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def rows(self) -> DataFrame:
        """Return each ``document`` struct with its ``shard``, ``slot``, ``size`` and ``split``.

        Rows with the same ``split`` are contiguous within one file and are read by one task.
        """
        if not self.files:
            metadata_schema = StructType.fromDDL(
                "shard int, slot long, size long, split long"
            )
            return create_literal_df(
                self.spark, [], metadata_schema.add("document", self.schema)
            )
        paths = [Location(self.spark, unquote(file.uri)).pattern for file in self.files]
        table = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        file_lookup = _build_lookup_table(
            self.spark, self.files, "uri string, shard int, first long, n long"
        )
        size = octet_length(coalesce_empty("document.text")).cast("long") + ROW_BYTES
        return (
            table.select(row_as_struct(), _file_metadata(table).alias("origin"))
            .join(file_lookup, col("origin.file_path") == col("uri"))
            .select(
                "shard",
                (col("first") + col("origin.row_index")).alias("slot"),
                size.alias("size"),
                xxhash64("uri", "origin.file_block_start").alias("split"),
                "document",
            )
        )


def plan_blocks(
    df: DataFrame, capacities: Sequence[float], costs: Costs = bytes_moved
) -> list[Block]:
    """Assign ``(shard, slot, size)`` rows to new shards in proportion to ``capacities``.

    Each row is assigned to the transfer that contains its middle byte, so a block boundary is off
    by at most half a row. Retained rows keep their slots, and incoming rows are appended with no
    gaps.
    """
    if not capacities or min(capacities) < 0 or not any(capacities):
        raise ValueError("some capacity must be positive, and none may be negative")
    df = materialize(df.select("shard", "slot", "size"))
    shard_sizes = dict(df.groupBy("shard").sum("size").collect())
    transfers = plan_min_cost_transfers(
        shard_sizes,
        _allocate_proportionally(sum(shard_sizes.values()), capacities),
        costs,
    )

    def retained_first_key(transfer: Sequence[int]) -> tuple:
        return transfer[0] != transfer[1], *transfer

    byte_ranges, assigned_bytes = [], defaultdict(int)
    for src, dst in sorted(transfers, key=retained_first_key):
        byte_ranges.append(
            (src, dst, assigned_bytes[src], assigned_bytes[src] + transfers[src, dst])
        )
        assigned_bytes[src] += transfers[src, dst]
    range_lookup = _build_lookup_table(
        df.sparkSession, byte_ranges, "shard int, new int, low long, high long"
    )
    block_stats = (
        with_exclusive_prefix_sums(df, ["shard"], ["slot"], before=col("size"))
        .join(range_lookup, "shard")
        .where("before + size div 2 BETWEEN low AND high - 1")
        .groupBy("shard", "new")
        .agg(F.min("slot"), F.count("*"), F.sum("size"))
        .collect()
    )
    blocks, next_slot = [], Counter()
    for src, dst, slot, count, size in sorted(block_stats, key=retained_first_key):
        blocks.append(Block(src, slot, count, size, dst, next_slot[dst]))
        next_slot[dst] += count
    return blocks


def reshard(
    shards: Shards, capacities: Sequence[float], target: str, costs: Costs = bytes_moved
) -> Shards:
    """Execute the plan from :func:`plan_blocks`, rewriting the affected files into ``target``.

    The manifest is written last and references unaffected files at their existing locations. Rows
    are identified by position only, so each is assigned exactly once regardless of its id or any
    duplicates. A null text counts as zero bytes. Texts are never split, so one that is larger than
    a shard may leave other shards empty. All columns are preserved, regardless of their names.
    Empty input produces no data files.
    """
    spark = shards.spark
    output_dir = Location(shards.spark, target)
    if output_dir.exists() and output_dir.entries():
        raise FileExistsError(target)
    blocks = plan_blocks(shards.rows(), capacities, costs)
    retained_counts = Counter(
        {b.old_shard: b.rows for b in blocks if b.old_shard == b.new_shard}
    )
    files = [
        file
        for file in shards.files
        if file.first_slot + file.rows <= retained_counts[file.shard]
    ]
    if affected_files := sorted(set(shards.files) - set(files)):
        files += _rewrite_shards(
            Shards(spark, shards.schema, affected_files), blocks, output_dir / "files"
        )
    manifest = {
        "schema": shards.schema.jsonValue(),
        "files": sorted(files, key=lambda file: file[1:]),
    }
    (output_dir / "manifest.json").write_text(json.dumps(manifest))
    return Shards.open(spark, target)


def _build_lookup_table(
    spark: SparkSession, entries: Sequence[Sequence], columns: str
) -> DataFrame:
    """Build a lookup DataFrame, with a broadcast hint unless it exceeds ``MAX_BROADCAST_BYTES``.

    Spark's auto-broadcast threshold would shuffle all the text at a few hundred thousand files.
    """
    values = (value for entry in entries for value in entry)
    estimated_bytes = sum(
        8 + len(value.encode()) if isinstance(value, str) else 8 for value in values
    )
    table = create_literal_df(spark, entries, columns)
    return broadcast(table) if estimated_bytes <= MAX_BROADCAST_BYTES else table


def _file_metadata(table: DataFrame) -> Column:
    return table.metadataColumn("_metadata")


def _allocate_proportionally(total: int, capacities: Sequence[float]) -> list[int]:
    cumulative = list(accumulate(map(Fraction, capacities), initial=0))
    return [
        high - low
        for low, high in pairwise(
            total * bound // cumulative[-1] for bound in cumulative
        )
    ]


def _rewrite_shards(
    affected: Shards, blocks: Sequence[Block], output_dir: Location
) -> list[ShardFile]:
    """Write one file per block and input split, so that each file's slots are contiguous."""
    spark = affected.spark
    existing_cols = {name.lower() for name in affected.schema.names}
    helper_cols = ["shard", "part", "slot"]
    while existing_cols.intersection(helper_cols):
        helper_cols = [f"new_{name}" for name in helper_cols]
    shard_col, part_col, slot_col = helper_cols

    block_schema = "old_shard int, old_slot long, rows long, bytes long, new_shard int, new_slot long"
    join_condition = expr(
        "shard = old_shard AND slot BETWEEN old_slot AND old_slot + rows - 1"
    )
    reassigned = (
        affected.rows()
        .join(_build_lookup_table(spark, blocks, block_schema), join_condition)
        .select(
            "document.*",
            expr("slot - old_slot + new_slot").alias(slot_col),
            col("new_shard").alias(shard_col),
            F.hex("split").alias(part_col),
        )
    )
    reassigned.sortWithinPartitions(*helper_cols).write.partitionBy(
        shard_col, part_col
    ).parquet(output_dir.path)
    written = spark.read.schema(reassigned.schema).parquet(output_dir.pattern)
    file_stats = written.groupBy(_file_metadata(written).file_path, shard_col).agg(
        F.min(slot_col), F.count("*")
    )
    return [ShardFile(*row) for row in file_stats.collect()]
