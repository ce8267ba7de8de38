"""Approximate summaries that stay cheap over the whole queue or table.

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters use the Karp-Schenker-Papadimitriou frequent-items pass
  (``DataFrame.stat.freqItems``), whose candidate list is bounded by
  ``1 / support`` per column, followed by an exact count of the candidates.

None of them shuffles one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.005, alias: str = "distinct") -> DataFrame:
    """Estimated number of distinct non-null values (relative standard deviation ``rsd``)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, column: str, probabilities, accuracy: int = 10_000) -> DataFrame:
    """One row per probability ``q`` with an estimated quantile ``seconds``.

    Rank error is at most ``1 / accuracy``.
    """
    qs = list(probabilities)
    est = df.agg(F.percentile_approx(F.col(column).cast("double"), qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("seconds"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.seconds").cast("double").alias("seconds"))


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values held by more than ``share`` of all rows, with their counts.

    The frequent-items pass guarantees every value above ``share`` is a
    candidate; the candidates (at most ``1 / share`` of them) are then counted
    exactly with a filtered aggregate, and those at or below ``share`` dropped.
    """
    total = df.count()
    cand_row = df.filter(F.col(column).isNotNull()).stat.freqItems([column], support=share).first()
    candidates = [v for v in (cand_row[0] or []) if v is not None]
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{column} string, records double")
    counted = (df.filter(F.col(column).isin(candidates)).groupBy(column)
               .agg(F.count(F.lit(1)).cast("double").alias("records")))
    return counted.filter(F.col("records") > F.lit(share * total))
