"""Collect ids into arrays for reports that show a whole group in one row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    flatten,
    shiftright,
    sort_array,
    struct,
)

# A page covers 2 ** PAGE_BITS consecutive ids, which bounds its size.
PAGE_BITS = 16


def collect_paged_lists(
    df: DataFrame, keys: Sequence[str], id_column: str, name: str
) -> DataFrame:
    """Collect each group's distinct ids into bounded, sorted arrays, one per ``page`` of ids.

    A hot group is spread over as many tasks as it has pages. Use this form for storage and joins.
    """
    page = shiftright(col(id_column), PAGE_BITS).alias("page")
    return df.groupBy(*keys, page).agg(sort_array(collect_set(id_column)).alias(name))


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], id_column: str, name: str
) -> DataFrame:
    """Collect each group's distinct ids into one ascending array.

    The ids are deduplicated and sorted per page. The final step only concatenates the pages into
    the output row, which takes 8 bytes per id; for longer lists use :func:`collect_paged_lists`.
    """
    sorted_pages = sort_array(collect_list(struct("page", name)))
    paged_df = collect_paged_lists(df, keys, id_column, name)
    return paged_df.groupBy(*keys).agg(flatten(sorted_pages[name]).alias(name))
