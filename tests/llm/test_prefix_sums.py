from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tests.support import rows
from tillwise.llm.prefix_sums import with_exclusive_prefix_sums


def test_prefix_sums_match_window_function_with_skewed_null_key(spark, as_if_large):
    df = spark.range(500).selectExpr(
        "id", "if(id % 4 = 0, id % 7, NULL) key", "id % 9 - 3 n"
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = df.select(
        "*", F.sum("n").over(window) - col("n"), row_number().over(window) - 1
    )
    result = with_exclusive_prefix_sums(
        df, ["key"], ["id"], total=col("n"), place=lit(1)
    )
    assert rows(result) == rows(expected)
