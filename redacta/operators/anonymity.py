"""Groups of at least k records that hide each other, by cutting ranges of their columns (Mondrian).

All records start as one group.  A group is cut in two at a value of one column as long as
both parts keep k records.  While groups are large, each pass cuts all of them at once, next to a
median; a small group is finished by one task.  A large group that has no cut, such as very many
equal records, stays as it is and is never brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redacta import workspace

#: Records up to which one task finishes a group.
SMALL_GROUP = 20_000
#: Stands for NULL, which counts as the least value.
NULL = -(1 << 40)


def _cuts(values: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """Per column the most even cut that leaves k rows on both sides: size of the smaller part, column, greatest value below."""
    for c in range(values.shape[1]):
        ordered = np.sort(values[:, c])
        ends = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1  # rows up to and with each value but the last
        smaller = np.minimum(ends, len(ordered) - ends)
        if len(ends) and smaller.max() >= k:
            at = int(smaller.argmax())
            yield int(smaller[at]), c, int(ordered[ends[at] - 1])


def cut_groups(values: np.ndarray, k: int) -> np.ndarray:
    """Number of each row's group after all possible cuts."""
    group, todo, done = np.zeros(len(values), np.int64), [np.arange(len(values))], 0
    while todo:
        rows = todo.pop()
        best = max(_cuts(values[rows], k), default=None)
        if best is None:
            group[rows] = done
            done += 1
        else:
            below = values[rows, best[1]] <= best[2]
            todo += [rows[below], rows[~below]]
    return group


def _finished(columns: list[str], k: int):
    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        rows["part"] = cut_groups(rows[columns].to_numpy(), k)
        return rows
    return finish


def _cut_large(rows: DataFrame, sizes: DataFrame, columns: list[str], k: int) -> DataFrame:
    """``rows`` of large groups with their next ``part``: 0 and 1, or NULL where a group has no cut.

    A median leaves k rows on either side of or at it, so if a column has any cut, then one of the two cuts
    beside the median's value will do.
    """
    medians = rows.groupBy("grp").agg(*[F.percentile_approx(c, 0.5, 10_000).alias(f"_m{i}") for i, c in enumerate(columns)])
    with_medians = rows.join(medians, "grp")
    sides = [(c, i, strict) for i, c in enumerate(columns) for strict in (0, 1)]

    def below(c: str, i: int, strict: int) -> Column:
        return F.col(c) < F.col(f"_m{i}") if strict else F.col(c) <= F.col(f"_m{i}")

    counts = with_medians.groupBy("grp").agg(*[F.count_if(below(*s)).alias(f"_n{j}") for j, s in enumerate(sides)]).join(sizes, "grp")
    smaller = [F.struct(F.least(f"_n{j}", F.col("size") - F.col(f"_n{j}")).alias("n"), F.lit(j).alias("side")) for j in range(len(sides))]
    chosen = counts.select("grp", F.greatest(*smaller).alias("_best")).select("grp", F.when(F.col("_best.n") >= k, F.col("_best.side")).alias("_side"))
    part = F.lit(None).cast("int")
    for j, s in enumerate(sides):
        part = F.when(F.col("_side") == j, F.when(below(*s), 0).otherwise(1)).otherwise(part)
    return with_medians.join(chosen, "grp").withColumn("part", part)


def hidden_groups(records: DataFrame, key: str, columns: list[str], work_dir: str, k: int = 5) -> DataFrame:
    """``key, grp`` and the columns, as whole numbers: groups that no cut can part while both sides keep ``k`` records.

    ``columns`` are numbers or dates; the records must be stored.  Each pass is stored under ``work_dir``.
    """
    spark, types = records.sparkSession, dict(records.dtypes)

    def number(c: str) -> Column:
        return F.coalesce((F.unix_date(c) if types[c] == "date" else F.col(c)).cast("bigint"), F.lit(NULL)).alias(c)

    rows = records.select(key, F.lit("").alias("grp"), *map(number, columns))
    finished, step = [], 0
    while True:
        sizes = rows.groupBy("grp").agg(F.count("*").alias("size"))
        sized = rows.join(sizes, "grp")
        small = sized.filter(F.col("size") <= SMALL_GROUP).drop("size")
        schema = f"{small.schema.simpleString()[7:-1].replace(':', ' ')}, part bigint"
        finished.append(small.groupBy("grp").applyInPandas(_finished(columns, k), schema).select(
            key, F.concat_ws(".", "grp", "part").alias("grp"), *columns))
        large = sizes.filter(F.col("size") > SMALL_GROUP)
        if large.isEmpty():
            break
        path = f"{work_dir}/cut-{step}"
        _cut_large(sized.filter(F.col("size") > SMALL_GROUP).drop("size"), large, columns, k).select(
            key, "grp", "part", *columns).write.mode("overwrite").parquet(path)
        cut = spark.read.parquet(path)
        finished.append(cut.filter(F.col("part").isNull()).select(key, "grp", *columns))
        rows = cut.filter(F.col("part").isNotNull()).select(key, F.concat("grp", F.col("part").cast("string")).alias("grp"), *columns)
        step += 1
    out = finished[0]
    for more in finished[1:]:
        out = out.union(more)
    path = f"{work_dir}/groups"
    out.write.mode("overwrite").parquet(path)
    for i in range(step):
        workspace.delete_own(spark, f"{work_dir}/cut-{i}")
    return spark.read.parquet(path)
