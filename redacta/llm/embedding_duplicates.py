"""Near-duplicate embeddings through robust-pruned neighbour graphs.

Equal vectors are folded into one class.  Classes with one label are cut into
cluster shards by planes between pairs of their own vectors; vectors near a plane go to
both sides, so shards overlap.  A large group of near copies lies next to every plane and cannot
be cut; it is compared in full, each pair of its blocks in a task of its own.  Each other shard builds a flat graph: every vector's
nearest neighbours, pruned so that no kept neighbour hides behind a closer one.  The shards'
adjacency lists are united, and every vector is searched for in its shards: greedily from
the medoid and the vector itself, then outwards through everything within range.  Each shard audits a share of its
searches against brute force, and each label that was cut audits some vectors against all of its rows.  Where too many
vectors miss a neighbour, all are compared in blocks.
Links are confirmed by cosine in double precision.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.llm.common import runs_by_key, stored
from redacta.llm.components import components

#: Vectors a shard aims at, neighbours considered and kept per vector, and width of the greedy search.
SHARD, NEAREST, DEGREE, BEAM = 2048, 32, 16, 24
#: Relation of distances above which a neighbour counts as hidden by a closer one.
PRUNE = 1.2
#: Distance to a plane up to which a vector goes to both sides.
MARGIN = 0.04
#: Vectors that planes are chosen by, and the share of comparisons that a plane may leave at most.
SAMPLED, LEFT = 128, 0.8
#: Vectors in a block of a group that is compared in full.
BLOCK = 8192
#: One search in so many is audited in a shard, and about so many vectors in a label that was cut.
AUDITED, LABEL_AUDITED = 20, 256
#: Share of audited vectors whose neighbours must all be found; below it, a shard or label is compared in blocks.
LEAST_RECALL = 0.98


def _unit(values: list[float | None] | None) -> np.ndarray | None:
    """The vector scaled to length 1, or None if it has no direction."""
    if values is None or None in values:
        return None
    vector = np.array(values, np.float64)
    top = np.abs(vector).max(initial=0)
    if not np.isfinite(top) or top == 0:
        return None
    vector /= top  # keeps the squares of tiny and huge values in range
    return vector / np.linalg.norm(vector)


def _planes(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Normals and offsets of planes between pairs of ``points``, each of which saves comparisons.

    A plane that most points lie next to would only copy them to both sides, and is not taken.
    """
    normals, middles = [], []
    shared = 1.0 - np.eye(len(points))  # in how many shards each pair of points would meet
    half = len(points) // 2
    for normal in points[:half] - points[half:2 * half]:
        length = np.linalg.norm(normal)
        if length == 0 or len(normals) == most:
            continue
        at = points @ (normal / length)
        ordered = np.sort(at)
        offsets = (ordered[1:] + ordered[:-1]) / 2
        low, high = at <= offsets[:, None] + MARGIN, at >= offsets[:, None] - MARGIN
        best = int(np.argmin(low.mean(axis=1)**2 + high.mean(axis=1)**2))
        cut = shared * (np.outer(low[best], low[best]) + 1.0 * np.outer(high[best], high[best]))
        if cut.sum() < LEFT * shared.sum():
            shared = cut
            normals.append(normal / length)
            middles.append(offsets[best])
    return np.array(normals), np.array(middles)


def _find_planes(placed: DataFrame, sizes: DataFrame, level: int) -> DataFrame:
    """``shard, parts, normals, middles`` for each shard of ``sizes`` (shard, count) that planes cut, from a sample of its vectors."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_by_key(batches, "shard"):
            count = group.column("count")[0].as_py()
            normals, middles = _planes(np.array([np.frombuffer(u) for u in group.column("unit").to_pylist()]), math.ceil(math.log2(count / SHARD)) + 1)
            if len(normals):
                yield pa.RecordBatch.from_pylist([{"shard": group.column("shard")[0].as_py(), "parts": math.ceil(count / BLOCK),
                                                   "normals": normals.tobytes(), "middles": middles.tobytes()}], schema)

    schema = pa.schema([("shard", pa.int64()), ("parts", pa.int64()), ("normals", pa.binary()), ("middles", pa.binary())])
    share = F.lit(float(SAMPLED << 30)) / F.col("count")
    sample = placed.join(sizes, "shard").where(F.pmod(F.xxhash64("id", F.lit(level)), F.lit(1 << 30)) < share)
    return sample.select("shard", "count", "id", "unit").repartition("shard").sortWithinPartitions("shard", "id").mapInArrow(
        find, "shard bigint, parts bigint, normals binary, middles binary")


def _cut(placed: DataFrame, planes: DataFrame, level: int) -> DataFrame:
    """The vectors of the shards in ``planes``, each in the new shards of its sides.  A task takes one part of a shard at a time."""
    def cut(vectors: pa.Table, plane: pa.Table) -> pa.Table:
        if not len(vectors):
            return vectors.drop_columns("part")
        shard, middles = plane.column("shard")[0].as_py(), np.frombuffer(plane.column("middles")[0].as_py())
        normals = np.frombuffer(plane.column("normals")[0].as_py()).reshape(len(middles), -1)
        take, shards = [], []
        for i, unit in enumerate(vectors.column("unit").to_pylist()):
            codes = [0]
            for side in normals @ np.frombuffer(unit) - middles:
                codes = [c << 1 | b for c in codes for b in ((0, 1) if abs(side) <= MARGIN else (int(side > 0),))]
            take += [i] * len(codes)
            shards += [int.from_bytes(hashlib.blake2b(f"{shard}/{level}/{c}".encode(), digest_size=8).digest(), "little", signed=True) for c in codes]
        out = vectors.drop_columns("part").take(pa.array(take, pa.int64()))
        return out.set_column(out.schema.get_field_index("shard"), "shard", pa.array(shards, pa.int64()))

    vectors = placed.join(planes.select("shard", "parts"), "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).select(*placed.columns, "part")
    copies = planes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    return vectors.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(cut, placed.schema)


def _split(classes: DataFrame) -> DataFrame:
    """Add ``shard``: cut groups above ``SHARD`` by planes as long as that saves comparisons.

    Sizes and planes are tables, so the driver holds none of them.
    """
    placed = classes.withColumn("shard", F.xxhash64("label", F.length("unit")))
    done = []
    for level in range(64):
        sizes = stored(_large(placed), "sizes")
        planes = stored(_find_planes(placed, sizes, level), "planes")
        if planes.isEmpty():
            break
        done.append(placed.join(planes.select("shard"), "shard", "left_anti").select(*placed.columns))
        placed = stored(_cut(placed, planes, level), "shards")
    return reduce(DataFrame.unionByName, done, placed)


def _large(shards: DataFrame) -> DataFrame:
    """``shard, count`` of the shards above ``SHARD``."""
    return shards.groupBy("shard").count().where(F.col("count") > SHARD)


def pruned_graph(units: np.ndarray) -> list[np.ndarray]:
    """Each vector's kept neighbours, nearest first; links go both ways."""
    n = len(units)
    out: list[list[int]] = [[] for _ in range(n)]
    k = min(NEAREST, n - 1)
    for start in range(0, n if k else 0, 1024):
        near = units[start:start + 1024] @ units.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        for row, candidates in enumerate(best):
            i = start + row
            candidates = candidates[np.argsort(-near[row, candidates], kind="stable")]
            apart = np.sqrt(np.maximum(0, 2 - 2 * near[row, candidates]))
            among = np.sqrt(np.maximum(0, 2 - 2 * units[candidates] @ units[candidates].T))
            open_ = np.ones(k, bool)
            for c in range(k):
                if open_[c]:
                    out[i].append(int(candidates[c]))
                    if len(out[i]) == DEGREE:
                        break
                    open_ &= PRUNE * among[c] > apart
    both = [set(own) for own in out]
    for i, own in enumerate(out):
        for j in own:
            both[j].add(i)
    return [np.array(sorted(own), np.int64) for own in both]


def range_search(units: np.ndarray, graph: list[np.ndarray], start: int, i: int, least: float) -> np.ndarray:
    """Vectors with cosine ``least`` or more to vector ``i``: greedy from ``start`` and ``i``, then through all in range."""
    target = units[i]
    seen = np.zeros(len(units), bool)
    starts = sorted({start, i})
    seen[starts] = True
    best = (units[starts] @ target).tolist()
    frontier = sorted((-near, j) for near, j in zip(best, starts))
    hits = [j for near, j in zip(best, starts) if near >= least]
    best.sort()
    while frontier:
        value, node = heapq.heappop(frontier)
        if len(best) >= BEAM and -value < best[0] and -value < least:
            break
        new = graph[node][~seen[graph[node]]]
        seen[new] = True
        for near, j in zip((units[new] @ target).tolist(), new.tolist()):
            if near >= least:
                hits.append(j)
            if len(best) < BEAM or near > best[0] or near >= least:
                heapq.heappush(frontier, (-near, j))
                (heapq.heappush if len(best) < BEAM else heapq.heappushpop)(best, near)
    return np.array([j for j in hits if j != i], np.int64)


def _found(units: np.ndarray, graph: list[np.ndarray], least: float) -> Iterator[np.ndarray]:
    """Neighbours in range of every vector, by search or, where the audit fails, in blocks."""
    medoid = int(np.argmax(units @ units.mean(axis=0)))
    audited = range(0, len(units), AUDITED)
    hits = true = 0
    for i in audited:
        near = units @ units[i] >= least
        near[i] = False
        if near.any():
            true += 1
            hits += len(range_search(units, graph, medoid, i, least)) == near.sum()
    if hits >= LEAST_RECALL * true:
        for i in range(len(units)):
            yield range_search(units, graph, medoid, i, least)
        return
    for start in range(0, len(units), 512):
        near = units[start:start + 512] @ units.T >= least
        near[np.arange(len(near)), np.arange(start, start + len(near))] = False
        yield from map(np.flatnonzero, near)


def _join(part: np.ndarray, near: np.ndarray, i: int) -> None:
    """Give ``i``, all of ``near`` and what they are joined with one number in ``part``."""
    if (part[near] != part[i]).any():
        joined = np.unique(np.append(part[near], part[i]))
        part[np.isin(part, joined)] = joined[0]


def _counted_before(own: int, all_shards: list[list[int]]) -> np.ndarray:
    """Per vector of shard ``own``, which of the lower shards hold it too: a pair that shares several shards counts in the lowest."""
    lower = {s: i for i, s in enumerate(sorted({s for shards in all_shards for s in shards if s < own}))}
    also = np.zeros((len(all_shards), len(lower)), np.float32)
    for row, shards in enumerate(all_shards):
        also[row, [lower[s] for s in shards if s < own]] = 1
    return also


def _in_blocks(members: DataFrame, sizes: DataFrame, least: float) -> DataFrame:
    """``a, b, links`` as exact counts inside each shard of ``members`` (shard, id, copies, unit, all_shards).

    ``sizes`` gives ``shard, count``.  A task holds two blocks at most, however large the shard.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_by_key(batches, "task"):
            ids, copies, own = (group.column(c).to_numpy() for c in ("id", "copies", "own"))
            units = np.array([np.frombuffer(u) for u in group.column("unit").to_pylist()])
            also = _counted_before(group.column("shard")[0].as_py(), group.column("all_shards").to_pylist())
            met = group.column("met")[0].as_py()
            left = np.flatnonzero(own == min(own[0], met))
            right = np.flatnonzero(own == max(own[0], met))
            part, links = np.arange(len(ids)), np.zeros(len(ids))
            for start in range(0, len(left), 512):
                rows = left[start:start + 512]
                near = (units[rows] @ units[right].T >= least) & (ids[rows, None] != ids[right])
                for i, hit in zip(rows, near):
                    _join(part, right[hit], i)
                new = near & (also[rows] @ also[right].T == 0)
                links[rows] += new @ copies[right].astype(float)
                if own[0] != met:
                    links[right] += copies[rows].astype(float) @ new
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[part]), pa.array(links.astype(np.int64))], names=["a", "b", "links"])

    blocks = F.ceil(F.col("count") / BLOCK)
    pairs = members.join(sizes, "shard").withColumn("own", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "met", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    return (pairs.select(F.xxhash64("shard", F.least("own", "met"), F.greatest("own", "met")).alias("task"), "own", "met", "shard", "id",
                         "copies", "unit", "all_shards")
            .repartition("task").sortWithinPartitions("task", "id").mapInArrow(compare, "a bigint, b bigint, links bigint"))


def _incomplete(groups: DataFrame, sizes: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """Those of ``sizes`` (shard, count) in which too many vectors have fewer links in ``found`` than in truth."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_by_key(batches, "task"):
            ids, copies, asked = (np.array(group.column(c)) for c in ("id", "copies", "asked"))
            units = np.array([np.frombuffer(u) for u in group.column("unit").to_pylist()])
            rows, others = np.flatnonzero(asked), np.flatnonzero(~asked)
            near = (units[rows] @ units[others].T >= least) & (ids[rows, None] != ids[others])
            yield pa.RecordBatch.from_arrays([group.column("shard").combine_chunks().take(pa.array(rows)), pa.array(ids[rows]),
                                              pa.array((near @ copies[others].astype(float)).astype(np.int64))], names=["shard", "a", "links"])

    blocks = F.ceil(F.col("count") / BLOCK)
    sized = groups.join(sizes, "shard")
    asked = sized.where(F.pmod(F.xxhash64("id", F.lit(-1)), F.lit(1 << 30)) < F.lit(float(LABEL_AUDITED << 30)) / F.col("count"))
    rows = sized.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))).withColumn("asked", F.lit(True)))
    true = (rows.select(F.xxhash64("shard", "block").alias("task"), "shard", "id", "copies", "unit", "asked")
            .repartition("task").sortWithinPartitions("task", "id").mapInArrow(count, "shard bigint, a bigint, links bigint")
            .groupBy("shard", "a").agg(F.sum("links").alias("expected")).where("expected > 0"))
    recall = true.join(found.groupBy("a").agg(F.sum("links").alias("links")), "a", "left").groupBy("shard").agg(
        F.avg((F.coalesce("links", F.lit(0)) >= F.col("expected")).cast("double")).alias("recall"))
    return sizes.join(recall.where(F.col("recall") < LEAST_RECALL), "shard").select("shard", "count")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """One row per input row: ``vec_id, n_links, component_id, kept``.

    Vectors with equal, non-null labels are linked when their cosine is ``least`` or more.  Vectors that are
    null, zero, or hold null or non-finite components, and rows with a null label or id, link with
    nothing and are kept.  Vectors of different length are not compared.  Other columns are ignored.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [None if name is None or label is None or (u := _unit(values)) is None else u.tobytes()
                     for name, values, label in zip(*(c.to_pylist() for c in batch.columns))]
            contents = [None if u is None else hashlib.blake2b(f"{label}/".encode() + u, digest_size=16).digest()
                        for u, label in zip(units, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(units, pa.binary()), pa.array(contents, pa.binary())],
                                             names=["vec_id", "label", "unit", "content"])

    rows = stored(vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("values"),
                                 F.col(label_col).cast("string").alias("label"))
                  .mapInArrow(clean, "vec_id bigint, label string, unit binary, content binary"), "vectors")
    classes = stored(rows.where("content is not null").groupBy("content").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("unit").alias("unit")), "classes")
    shards = stored(_split(classes.select("id", "copies", "label", "unit")).select("shard", "id", "copies", "unit"), "shards")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_by_key(batches, "shard"):
            ids = group.column("id").to_numpy()
            graph = pruned_graph(np.array([np.frombuffer(u) for u in group.column("unit").to_pylist()]))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(g) for g in graph])), pa.array(ids[np.concatenate(graph)])]
                                             if len(ids) > 1 else [pa.array([], pa.int64())] * 2, names=["id", "near"])

    where = shards.groupBy("id").agg(F.collect_list("shard").alias("all_shards"))
    large = stored(_large(shards), "large")
    in_full = _in_blocks(shards.join(large.select("shard"), "shard", "left_semi").join(where, "id"), large, least)
    shards = shards.join(large.select("shard"), "shard", "left_anti")
    in_order = shards.repartition("shard").sortWithinPartitions("shard", "id")
    lists = in_order.mapInArrow(build, "id bigint, near bigint").groupBy("id").agg(F.collect_set("near").alias("near"))
    members = shards.join(lists, "id", "left").join(where, "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_by_key(batches, "shard"):
            ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
            units = np.array([np.frombuffer(u) for u in group.column("unit").to_pylist()])
            graph = []
            for near in group.column("near").to_pylist():
                at = np.searchsorted(ids, np.array(near or [], np.int64)).clip(max=len(ids) - 1)
                graph.append(at[ids[at] == near] if near else np.empty(0, np.int64))  # neighbours in other shards are found there
            also = _counted_before(group.column("shard")[0].as_py(), group.column("all_shards").to_pylist())
            part, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for i, near in enumerate(_found(units, graph, least)):
                links[i] = copies[near[also[near] @ also[i] == 0]].sum()
                _join(part, near, i)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[part]), pa.array(links)], names=["a", "b", "links"])

    found = stored(members.repartition("shard").sortWithinPartitions("shard", "id").mapInArrow(search, "a bigint, b bigint, links bigint")
                   .unionByName(in_full), "links")
    groups = classes.select(F.xxhash64("label", F.length("unit")).alias("shard"), "id", "copies", "unit",
                            F.array().cast("array<bigint>").alias("all_shards"))
    cut = stored(_large(groups), "cut")
    again = stored(_incomplete(groups, cut, found, least), "incomplete")
    if not again.isEmpty():
        redone = groups.join(again.select("shard"), "shard", "left_semi")
        found = stored(found.join(redone.select(F.col("id").alias("a")), "a", "left_anti").unionByName(_in_blocks(redone, again, least)), "links")
    linked = classes.select("content", "id", "copies").join(found.groupBy("a").agg(F.sum("links").alias("links")), F.col("id") == F.col("a")).join(
        components(found.select("a", "b")), F.col("id") == F.col("node"), "left").select(
        "content", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return rows.select("vec_id", "content").join(linked, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
