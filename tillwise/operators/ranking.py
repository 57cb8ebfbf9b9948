"""Top-k selection. Each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def get_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based ``rank_no``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank_no``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).where(col("rank_no") <= k)
