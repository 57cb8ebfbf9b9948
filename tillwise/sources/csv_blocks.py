"""Split CSV files of any size into records in parallel, allowing newlines in quoted fields.

Spark's multi-line CSV reader assigns each file to a single task, because a task that starts
mid-file cannot know whether it is inside quotes. Here, one aggregation computes each block's final
quote state for both possible initial states, which then determines every block's actual initial
state. Most blocks have one record per line; only the rest are shuffled to merge multi-line records.

Every reader returns :data:`RECORD_TEXT_SCHEMA` rows without headers or empty lines, with IDs in
file order. A record with an unterminated quote would extend to the end of its file, so it is
returned as separate lines flagged ``unclosed``.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    last,
    lit,
    sort_array,
    struct,
)

from tillwise.functions.csv_fields import (
    ends_inside_quotes,
    split_file,
    strip_carriage_return,
)
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import create_literal_df, materialize

RECORD_TEXT_SCHEMA = (
    "file_id bigint, record_id bigint, record_text string, unclosed boolean"
)

_BLOCK_KEY = ["file_id", "start", "block"]


class FilePart(NamedTuple):
    """A part file of the table ``file_id``; ``start`` is its byte offset across all parts."""

    file_id: int
    start: int
    header_text: str
    location: Location
    size: int


def read_whole(parts: Sequence[FilePart]) -> DataFrame:
    """Read records from parts that are small enough to split in memory."""
    unclosed_expr = ends_inside_quotes("text")
    lines_expr = "explode(if(unclosed, split(text, '\\n'), array(text))) AS value"
    return _finalize_records(
        _scan(parts, wholetext=True)
        .selectExpr(
            "file_id", "start", f"posexplode({split_file('value')}) AS (place, text)"
        )
        .where("place > 0")
        .selectExpr(
            "file_id",
            "start + place AS record_id",
            "text",
            f"{unclosed_expr} AS unclosed",
        )
        .selectExpr("file_id", "record_id", lines_expr, "unclosed")
    )


def filter_line_delimited_parts(parts: Sequence[FilePart]) -> list[FilePart]:
    """Return the parts that have one record per line and no repeated header line."""
    line_delimited_df = (
        _scan(parts)
        .withColumn("opens", expr(ends_inside_quotes("value")))
        .groupBy("file_id", "start")
        .agg(expr("NOT any(opens) AND count_if(value = header_text) = 1 AS plain"))
        .where("plain")
    )
    part_keys = {(row.file_id, row.start) for row in line_delimited_df.collect()}
    return [part for part in parts if (part.file_id, part.start) in part_keys]


def read_lines(parts: Sequence[FilePart]) -> DataFrame:
    """Read parts accepted by :func:`filter_line_delimited_parts` directly, without record IDs."""
    lines_df = _scan(parts).where("value != header_text")
    return _finalize_records(
        lines_df.selectExpr("*", "bigint(NULL) AS record_id", "false AS unclosed")
    )


def read_blocks(parts: Sequence[FilePart]) -> DataFrame:
    """Read records from arbitrary parts, merging records that span multiple lines."""
    # Spark's file splits depend on the live executors, so materialize to keep the blocks stable.
    lines_df = materialize(
        _scan(parts).selectExpr(
            *_BLOCK_KEY,
            "value",
            "monotonically_increasing_id() AS line_no",
            f"{ends_inside_quotes('value')} AS opens",
            f"{ends_inside_quotes('value', starts_inside=True)} AS stays",
        )
    )
    blocks_df = create_literal_df(
        lines_df.sparkSession,
        _scan_block_quote_states(lines_df),
        "file_id bigint, start bigint, block bigint, last_line_no bigint, last_id bigint,"
        " stitched boolean, continued_id bigint, continues_header boolean, unclosed_id bigint",
    )
    line_delimited_df = (
        lines_df.join(blocks_df.where("NOT stitched"), _BLOCK_KEY)
        .withColumn("record_id", expr("last_id - (last_line_no - line_no)"))
        .where("record_id > start")
    )
    numbered_df = _assign_record_ids(
        lines_df.join(blocks_df.where("stitched"), _BLOCK_KEY)
    )
    sorted_lines = sort_array(collect_list(struct("block", "line_no", "value")))
    multiline_df = (
        numbered_df.where("NOT alone")
        .groupBy("file_id", "record_id")
        .agg(array_join(sorted_lines["value"], "\n"), lit(False))
    )
    return _finalize_records(
        line_delimited_df.selectExpr(
            "file_id", "record_id", "value", "false AS unclosed"
        )
        .union(
            numbered_df.where("alone").select(
                "file_id", "record_id", "value", "unclosed"
            )
        )
        .union(multiline_df)
    )


def _scan(parts: Sequence[FilePart], wholetext: bool = False) -> DataFrame:
    """Read each line or whole file as ``value``, with its part metadata and block byte offset."""
    spark = parts[0].location.spark
    read_specs = [part.location.readable() for part in parts]
    mount_options = {
        key: value for spec in read_specs for key, value in spec.options.items()
    }
    reader = spark.read.options(**mount_options, lineSep="\n", wholetext=wholetext)
    df = reader.load([spec.pattern for spec in read_specs], "text")
    block_offset = expr("_metadata.file_block_start AS block")
    if len(parts) == 1:
        file_id, start, header_text, *_ = parts[0]
        key_columns = expr(f"{file_id}L AS file_id"), expr(f"{start}L AS start")
        return df.select(
            *key_columns, lit(header_text).alias("header_text"), block_offset, "value"
        )
    parts_df = create_literal_df(
        spark,
        [(spec.uri, *part[:3]) for spec, part in zip(read_specs, parts)],
        "uri string, file_id bigint, start bigint, header_text string",
    )
    validated_file_id = expr(
        "coalesce(file_id, raise_error('unexpected file ' || uri))"
    )
    df = df.select(expr("_metadata.file_path AS uri"), block_offset, "value")
    return df.join(parts_df, "uri", "left").withColumn("file_id", validated_file_id)


def _scan_block_quote_states(lines_df: DataFrame) -> Iterator[tuple]:
    """Propagate quote state across blocks on the driver (only about eight blocks per gigabyte)."""
    transitions_expr = "if(opens OR NOT stays, struct(line_no, opens, stays), NULL)"
    end_states_expr = f"""aggregate(sort_array(collect_list({transitions_expr})), array(false, true),
        (states, line) -> transform(states, inside -> if(inside, line.stays, line.opens)))"""
    open_record_expr = (
        "min_by(opens, line_no) AND max(if(stays, -1, line_no)) <= min(line_no)"
    )
    summaries_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        F.max("line_no").alias("last_line_no"),
        expr("start + block + count(*) - 1 AS last_id"),
        expr("any(opens) AS opens"),
        expr("NOT every(stays) AS closes"),
        expr(f"{end_states_expr} AS ends_inside"),
        expr(f"{open_record_expr} AS one_open_record"),
    )
    for _, part_blocks in groupby(
        sorted(summaries_df.collect()), key=lambda block: block[:2]
    ):
        block_states, open_record_id, in_header = [], None, True
        for block in part_blocks:
            in_quotes = open_record_id is not None
            block_states.append(
                (*block[:5], in_quotes or block.opens, open_record_id, in_header)
            )
            in_header &= not block.closes if in_quotes else block.one_open_record
            if not block.ends_inside[in_quotes]:
                open_record_id = None
            elif block.closes or not in_quotes:
                open_record_id = block.last_id
        yield from ((*state, open_record_id) for state in block_states)


def _assign_record_ids(lines_df: DataFrame) -> DataFrame:
    """Drop header lines, add ``record_id``, and flag lines that need no merging as ``alone``."""
    block_window = Window.partitionBy(*_BLOCK_KEY)
    running_window = block_window.orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    # Each line either sets the quote state to a fixed value, toggles it, or leaves it unchanged.
    base_state = last(expr("if(opens = stays, opens != flipped, NULL)"), True).over(
        preceding_window
    )
    in_quotes = coalesce(base_state, isnotnull("continued_id")) != col("flipped")
    start_count = count_if(~col("inside"))
    record_id = expr("if(started = 0, continued_id, last_id - records + started)")
    return (
        lines_df.withColumn(
            "flipped",
            expr("count_if(opens AND NOT stays)").over(preceding_window) % 2 == 1,
        )
        .withColumn("inside", in_quotes)
        .withColumns(
            {
                "started": start_count.over(running_window),
                "records": start_count.over(block_window),
            }
        )
        .withColumn("record_id", record_id)
        .where("if(started = 0, NOT continues_header, block > 0 OR started > 1)")
        .withColumn("unclosed", expr("record_id <=> unclosed_id"))
        .withColumn("alone", expr("unclosed OR NOT (inside OR opens)"))
    )


def _finalize_records(df: DataFrame) -> DataFrame:
    text_expr = f"{strip_carriage_return('value')} AS record_text"
    non_empty_df = df.where(r"value NOT IN ('', '\r')")
    return non_empty_df.selectExpr("file_id", "record_id", text_expr, "unclosed")
