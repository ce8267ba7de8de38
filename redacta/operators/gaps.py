"""Ranges of numbers that a numbered feed never delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers looked at together; of each block only its edges meet those of the others.
BLOCK = 1 << 20


def missing_ranges(numbers: DataFrame, column: str, block: int = BLOCK) -> DataFrame:
    """``first_missing, last_missing, missing`` of every gap between the least and the greatest number of ``column``.

    Repeated and NULL numbers change nothing.
    """
    present = numbers.select(F.col(column).alias("at")).filter(F.col("at").isNotNull()).distinct().withColumn("_block", F.floor(F.col("at") / block))
    inside = present.select(F.lag("at").over(Window.partitionBy("_block").orderBy("at")).alias("before"), F.col("at").alias("after"))
    # One row for each block.
    edges = present.groupBy("_block").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    between = edges.select(F.lag("high").over(Window.orderBy("_block")).alias("before"), F.col("low").alias("after"))
    return inside.union(between).filter(F.col("after") - F.col("before") > 1).select(
        (F.col("before") + 1).alias("first_missing"), (F.col("after") - 1).alias("last_missing"), (F.col("after") - F.col("before") - 1).alias("missing"))
