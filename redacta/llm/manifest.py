"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves.  Those of one source, in the order of their ids, form a tree of runs of 16,
and the sources' roots form another.  A row's rank in its source, written with
base 16, says where it lies.  Within blocks of 4096 leaves the digits are grouped away one by
one, each level nesting the structs of the level below; the blocks' roots are the leaves of the
next, 4096 times smaller layer.  On the way back, each block is unfolded level by level
and every child takes the digests beside it along, which is its proof.  Rows are never
joined with each other, and no task holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redacta.llm.common import small_side, stored

#: Children of a node, and levels within a block.
WIDTH, LEVELS = 16, 3
BLOCK = WIDTH ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its value, or ``-`` if null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside it, level by level."""
    return F.aggregate(path, leaf, lambda below, run: F.sha2(F.concat(run["before"], below, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all digests beside a leaf, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df``, stored in this order, with each row's ``position`` from 0; nulls come first.

    Rows are dealt by range and counted by partition, so no task sees more than a part of them.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    # One row for each partition.
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), part == F.col("_part")).withColumn("position", F.col("_offset") + row).drop("_at", "_part", "_offset")


def _blocks(nodes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``tree, block, height, size, digest, kids``: up to 4096 nodes nested in runs of runs of runs.

    ``nodes`` has ``tree``, ``rank`` and ``digest``, and ``size``, the number of nodes of its tree.  A
    small tree needs fewer levels (``height``); the levels above then have one child and its digest.
    """
    height = F.when(F.col("size") <= 1, 0)
    for level in range(1, LEVELS):
        height = height.when(F.col("size") <= WIDTH ** level, level)
    digit = {f"_d{i}": F.expr(f"cast(rank div {WIDTH ** i} % {WIDTH} as int)") for i in range(LEVELS)}
    above = ["tree", "block", "height", "size"]
    out = nodes.select("tree", F.expr(f"rank div {BLOCK}").alias("block"), height.otherwise(LEVELS).alias("height"), "size", "digest", *keep,
                       *[d.alias(name) for name, d in digit.items()]).repartition("tree", "block")
    for level in range(LEVELS):
        child = F.struct(f"_d{level}", "digest", *(keep if level == 0 else ["kids"]))
        out = out.groupBy(*above, *[f"_d{i}" for i in range(level + 1, LEVELS)]).agg(F.array_sort(F.collect_list(child)).alias("kids")).withColumn(
            "digest", F.when(F.col("height") > level, F.sha2(F.array_join("kids.digest", ""), 256)).otherwise(F.col("kids")[0]["digest"]))
    return out


def _roots(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``tree, digest`` of each tree's root, and the layers of nodes that lead there, the lowest first."""
    layers = [nodes]
    while True:
        up = stored(_blocks(layers[-1]).select("tree", F.col("block").alias("rank"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), "digest"), "roots")
        if not (up.agg(F.max("size")).first()[0] or 0) > 1:
            return up.select("tree", "digest"), layers
        layers.append(up)


def _unfolded(nodes: DataFrame, above: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``tree, rank, digest, path`` of all nodes, given those of their blocks in ``above``; its other columns come along."""
    more = [c for c in above.columns if c not in ("tree", "rank", "digest", "path")]
    out = _blocks(nodes, keep).join(above.select("tree", F.col("rank").alias("block"), "path", *more), ["tree", "block"]).withColumn(
        "rank", F.col("block"))
    for level in reversed(range(LEVELS)):
        names = F.col("kids.digest")
        runs = F.transform("kids", lambda kid, i: F.struct(kid.alias("kid"), F.struct(
            F.array_join(F.slice(names, 1, i), "").alias("before"), F.array_join(F.slice(names, i + 2, WIDTH), "").alias("after")).alias("run")))
        below = ["kid.digest", *(f"kid.{c}" for c in (keep if level == 0 else ["kids"]))]
        out = out.select("tree", "rank", "height", "path", *more, F.explode(runs).alias("_child")).select(
            "tree", (F.col("rank") * WIDTH + F.col(f"_child.kid._d{level}")).alias("rank"), "height", *more, *[f"_child.{c}" for c in below],
            F.when(F.col("height") > level, F.concat(F.array("_child.run"), "path")).otherwise(F.col("path")).alias("path"))
    return out.drop("height")


def proofs(docs: DataFrame, fields: tuple[str, ...] = FIELDS, source_col: str = "source", id_col: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, leaf, subroot, root, path`` per row, and the (small) columns ``keep`` as they are.

    ``leaf`` is the digest of ``fields``, ``subroot`` that of the row's source, ``root`` that of the dataset;
    ``folded(leaf, path)`` gives the root again.  Sources are ordered bytewise, null first; a null id comes
    first, and rows with equal ids are ordered by their digests.  Every row is a leaf, repeated ones too.  An empty
    table has no root and no rows.
    """
    names = {c: f"_keep{i}" for i, c in enumerate(keep)}
    held = tuple(names.values())
    leaves = _numbered(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("doc_id"), leaf_digest(*fields).alias("digest"),
                                   *[F.col(c).alias(n) for c, n in names.items()]), "source", "doc_id", "digest")
    sources = stored(_numbered(leaves.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("size")), "source")
                     .select(F.col("source").alias("_source"), F.col("position").alias("tree"), "first", "size"), "sources")
    nodes = leaves.join(small_side(sources), F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", (F.col("position") - F.col("first")).alias("rank"), "size", "digest", "doc_id", *held)
    subroots, layers = _roots(nodes)
    tops = stored(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("rank"), F.lit(sources.count()).alias("size"), "digest"), "subroots")
    root, upper = _roots(tops)
    above = root.select("tree", F.lit(0).cast("bigint").alias("rank"), F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    for layer in reversed(upper):
        above = stored(_unfolded(layer, above), "paths")
    above = above.select(F.col("rank").alias("tree"), F.lit(0).cast("bigint").alias("rank"), "path", "root", F.col("digest").alias("subroot"))
    for layer in reversed(layers[1:]):
        above = stored(_unfolded(layer, above), "paths")
    return _unfolded(nodes, above, ("doc_id", *held)).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col(n).alias(c) for c, n in names.items()])
