"""Discover candidate keys and foreign keys that an export does not declare."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    row_number,
)

from tillwise.functions.spellings import trim_to_null
from tillwise.functions.text import normalize_header
from tillwise.sources.exports import ExportFile, Exports
from tillwise.sources.scratch import create_literal_df, materialize

# The ordinals of one or two columns; a single column repeats its ordinal.
ColumnSet = tuple[int, int]


def find_composite_keys(exports: Exports, files: Sequence[ExportFile]) -> DataFrame:
    """Find minimal unique keys of one or two columns in files that have no unique ``id``.

    Three passes prune the search: ``id`` columns, then single columns, then only the column pairs
    whose cardinalities multiply to at least the record count.
    """
    id_columns = {
        file: [(n, n) for n in _find_ordinals(file, lambda name: name == "id")]
        for file in files
    }
    keyed_file_ids = {
        row.file_id
        for row in _count_values(exports, id_columns)
        if row.values == row.records
    }
    column_stats = _count_values(
        exports,
        {
            file: [(n, n) for n in range(1, len(file.header) + 1)]
            for file in files
            if file.file_id not in keyed_file_ids
        },
    )
    candidate_columns = defaultdict(list)
    for row in sorted(column_stats, key=lambda row: row.first):
        if row.filled == row.records > row.values:
            candidate_columns[row.file_id].append(row)
    candidate_pairs = {
        file: [
            (a.first, b.first)
            for a, b in combinations(candidate_columns[file.file_id], 2)
            if a.values * b.values >= a.records
        ]
        for file in files
    }
    file_names = {file.file_id: file.name for file in files}
    return create_literal_df(
        exports.spark,
        [
            (file_names[row.file_id], row.first, row.second, row.records)
            for row in column_stats + _count_values(exports, candidate_pairs)
            if row.values == row.records
        ],
        "file_name string, first_ordinal int, second_ordinal int, record_count bigint",
    )


def find_foreign_keys(
    exports: Exports, files: Sequence[ExportFile], min_percent: int = 95
) -> DataFrame:
    """Match each ``*_id`` column to ``id`` columns containing at least ``min_percent`` of its values.

    Each distinct value is mapped to the set of columns it occurs in, and identical sets are counted.
    This small aggregate gives the overlap of any two columns, which avoids pairwise joins.
    """
    key_columns = []
    for file in files:
        children = _find_ordinals(file, lambda name: name.endswith("_id"))
        parents = _find_ordinals(file, lambda name: name == "id")[:1]
        key_columns += [
            (file.file_id, n, file.name, n in parents) for n in children + parents
        ]
    columns_df = create_literal_df(
        exports.spark,
        [(column_id, *column) for column_id, column in enumerate(key_columns)],
        "number int, file_id bigint, ordinal int, file_name string, is_parent boolean",
    )

    def collect_column_ids(condition: str) -> Column:
        return expr(f"sort_array(collect_list(if({condition}, number, NULL)))")

    overlap_counts = materialize(
        exports.cells(files)
        .join(columns_df, ["file_id", "ordinal"])
        .select("text", "number", "is_parent")
        .distinct()
        .groupBy("text")
        .agg(
            collect_column_ids("NOT is_parent").alias("children"),
            collect_column_ids("is_parent").alias("parents"),
        )
        .groupBy("children", "parents")
        .agg(count("text").alias("distinct_values"))
        .where("distinct_values > 0")
    )
    cardinalities = (
        overlap_counts.selectExpr(
            "explode(concat(children, parents)) AS number", "distinct_values"
        )
        .groupBy("number")
        .agg(F.sum("distinct_values").alias("size"))
        .join(columns_df, "number")
        .select("number", "file_name", "ordinal", "size")
    )
    rank_window = Window.partitionBy("child").orderBy(
        desc("matched_values"), "parent_values", "parent_file"
    )
    return (
        overlap_counts.withColumn("child", explode("children"))
        .withColumn("parent", explode("parents"))
        .groupBy("child", "parent")
        .agg(F.sum("distinct_values").alias("matched_values"))
        .join(
            cardinalities.toDF("child", "child_file", "child_ordinal", "child_values"),
            "child",
        )
        .join(
            cardinalities.toDF(
                "parent", "parent_file", "parent_ordinal", "parent_values"
            ),
            "parent",
        )
        .where(col("matched_values") * 100 >= col("child_values") * min_percent)
        .select(
            "child_file",
            "child_ordinal",
            "parent_file",
            "child_values",
            "parent_values",
            "matched_values",
            row_number().over(rank_window).alias("rank_no"),
        )
    )


def _find_ordinals(file: ExportFile, predicate: Callable[[str], bool]) -> list[int]:
    return [
        n
        for n, field in enumerate(file.header, 1)
        if predicate(normalize_header(field))
    ]


def _count_values(
    exports: Exports, column_sets: Mapping[ExportFile, Sequence[ColumnSet]]
) -> list[Row]:
    """Count total ``records``, non-null records (``filled``) and distinct ``values`` per column set."""
    files = [file for file in column_sets if column_sets[file]]
    if not files:
        return []
    column_sets_df = create_literal_df(
        exports.spark,
        [(file.file_id, *ordinals) for file in files for ordinals in column_sets[file]],
        "file_id bigint, first int, second int",
    )
    return (
        exports.headed_records(files)
        .join(column_sets_df, "file_id")
        .withColumn("a", expr(trim_to_null("fields[first - 1]")))
        .withColumn(
            "b", expr(f"if(first = second, '', {trim_to_null('fields[second - 1]')})")
        )
        .groupBy("file_id", "first", "second")
        .agg(
            count("*").alias("records"),
            expr("count(a, b) AS filled"),
            count_distinct("a", "b").alias("values"),
        )
        .collect()
    )
