"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every source gets a target size.  A source's documents are taken as many whole
times as fit; the remainder takes the documents whose hash lies under a
threshold.  The threshold comes from histograms: sizes are summed by source and
hash bucket, the bucket where the running sum passes the budget is found, and only
that bucket is split further.  A larger budget gives a higher threshold, so a
smaller mix is always contained in a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redacta.llm.common import stored

#: Hash bits resolved by one histogram, and histograms: 48 bits tell all documents apart.
BITS, LEVELS = 12, 4
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Sources in code point order, null last, take ``weights`` in turn and share ``share``
    times the total size; none gets over ``most`` times its own size, and what exceeds
    that is shared again by weight.  Sources sorted by the share at which they fill up
    give the final level in one pass.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size")).withColumn(
        "budget", min(share, most) * F.sum("source_size").over(everything))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("budget") - filled) / open_weight
    levels = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    return levels.select("source", "source_size", F.least(
        "cap", F.coalesce(F.max("level").over(everything), F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _hash(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.crc32(F.col(text_col))), 64 - BITS * LEVELS)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                              word_count(F.col(text_col)).alias("size"), _hash(id_col, text_col).alias("hash")), "sizes")


def thresholds(sized: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Per source its target, the whole times it is taken, and the hash threshold of the remainder.

    ``prefix`` is the hash bucket in which the budget ends and ``need`` what of it is left at the bucket's start.
    """
    aims = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(aims.withColumn("whole", whole).withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
                   .withColumn("prefix", F.lit(0).cast("bigint")), "thresholds")
    keep = ["source", "source_size", "target", "whole"]
    for level in range(1, LEVELS + 1):
        bits = BITS * (LEVELS - level)
        inside = sized.alias("d").join(state.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                       & (F.shiftright("d.hash", bits + BITS) == F.col("s.prefix")))
        buckets = inside.groupBy(*[F.col(f"s.{c}") for c in keep], "s.need", F.shiftright("d.hash", bits).alias("bucket")).agg(
            F.sum("d.size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
        # The last bucket that starts within the budget is the one in which the budget ends.
        last = buckets.withColumn("before", before).where("before <= need").groupBy(*keep, "need").agg(
            F.max(F.struct("bucket", "before")).alias("b"))
        state = stored(last.select(*keep, F.col("b.bucket").alias("prefix"), (F.col("need") - F.col("b.before")).alias("need")), "thresholds")
    return state


def _copies(source: Column, size: Column, hash: Column, state: DataFrame) -> tuple[Column, Column]:
    """Join condition with the thresholds, and how often a document is taken.

    The document on the border is taken if that brings the sum nearer to the target.
    """
    near = (hash == state["prefix"]) & (2 * state["need"] >= size) & (state["need"] > 0)
    return source.eqNullSafe(state["source"]), (state["whole"] + F.when((hash < state["prefix"]) | near, 1).otherwise(0)).cast("bigint")


def mix(docs: DataFrame, weights: list[int], *, share: float = 1.0, most: float = 2.0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` counts words (null text: 0), ``copies`` how often the mix takes the
    document and ``taken`` = copies * size.  The choice depends on the id and text
    alone, so reruns agree, and rows equal in both are taken together.
    Without any words all targets are 0.  Other columns are ignored.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    state = thresholds(sized, weights, share, most)
    same, copies = _copies(sized["source"], sized["size"], sized["hash"], state)
    return sized.join(state, same).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, weights: list[int], *, share: float = 1.0, most: float = 2.0, id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them; all columns stay."""
    state = thresholds(_sized(docs, id_col, text_col, source_col), weights, share, most)
    same, copies = _copies(docs[source_col].cast("string"), word_count(docs[text_col]), _hash(id_col, text_col), state)
    taken = docs.join(state, same).select(*[docs[c] for c in docs.columns], F.array_repeat(F.lit(1), copies.cast("int")).alias("_copies"))
    return taken.select(*docs.columns, F.explode("_copies").alias("_copy")).drop("_copy")
