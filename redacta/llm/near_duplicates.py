"""Near-duplicate documents by word shingles, MinHash bands and sequential Bayesian pruning.

Documents with equal shingle sets are folded into one class first.  MinHash
bands then give buckets of candidate classes.  Within a bucket, signatures are
compared in batches of hashes; a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below
``miss_probability``.  Survivors form clusters, and inside a cluster links are
confirmed on the full shingle sets.

A bucket or cluster never has to fit in one task: large ones are cut into
blocks that share some anchor members, and members still apart from the largest
part are compared with all others afterwards, two half blocks in a task.  Tasks emit spanning links, not
all pairs, so their output grows with the members only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.llm.common import bound_text_batches, runs_by_key, small_side, stored
from redacta.llm.components import components
from redacta.llm.hashing import SAFE_LENGTH, mixed, slice_hashes

HASHES, BAND_HASHES, BATCH_HASHES = 64, 4, 16
ANCHORS = 32
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer words gives one hash of its whole sequence; one without words, none.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_WHITE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    word = slice_hashes(data, starts, ends)
    for i in np.flatnonzero(ends - starts >= SAFE_LENGTH):
        word[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    n = min(words, len(word))
    out = np.zeros(len(word) - n + 1, np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(3) + word[i:len(word) - n + 1 + i])
    return np.unique(out)


_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature: per hash function, the smallest value over the set."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(shingles), 4096):  # bounds the memory of very long texts
        part = (shingles[i:i + 4096, None] * _FACTORS) >> np.uint64(32)
        low = np.minimum(low, part.min(axis=0).astype(np.uint32))
    return low


def least_matches(threshold: float, miss_probability: float) -> list[int]:
    """Per number of compared hashes (a batch more each time), the fewest matches worth going on.

    With a uniform prior on the similarity, its posterior after m matches in n
    hashes is Beta(m + 1, n - m + 1), whose upper tail is a binomial sum.
    """
    out = []
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        term = [math.comb(n + 1, k) * threshold**k * (1 - threshold)**(n + 1 - k) for k in range(n + 2)]
        out.append(next(m for m in range(n + 1) if sum(term[:m + 1]) >= miss_probability))
    return out


def _spanning(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected; ``linked(i, rest)`` tells which of ``rest`` link to ``i``."""
    rest, queue = np.arange(size), []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        i = queue.pop()
        hit = linked(i, rest)
        for j in rest[hit]:
            yield i, j
        queue.extend(rest[hit])
        rest = rest[~hit]


def _by_signature(payloads: list[bytes], least: list[int]) -> Callable[[int, np.ndarray], np.ndarray]:
    rows = np.frombuffer(b"".join(payloads), np.uint32).reshape(len(payloads), HASHES)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        alive, found = np.arange(len(rest)), np.zeros(len(rest), np.int64)
        for step, fewest in enumerate(least):
            at = slice(step * BATCH_HASHES, (step + 1) * BATCH_HASHES)
            found[alive] += (rows[rest[alive], at] == rows[i, at]).sum(axis=1)
            alive = alive[found[alive] >= fewest]
        out = np.zeros(len(rest), bool)
        out[alive] = True
        return out

    return linked


def _by_sets(payloads: list[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    sizes = np.array([len(p) // 8 for p in payloads])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    values, codes = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True)
    mark = np.zeros(len(values), np.int64)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        near = np.flatnonzero(100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))
        out = np.zeros(len(rest), bool)
        if len(near):
            mark[codes[starts[i]:ends[i]]] = 1
            shared = np.array([mark[codes[starts[j]:ends[j]]].sum() for j in rest[near]])
            mark[codes[starts[i]:ends[i]]] = 0
            out[near] = 100 * shared >= percent * (sizes[rest[near]] + sizes[i] - shared)
        return out

    return linked


def _links(members: DataFrame, make: Callable[[list[bytes]], Callable], block_bytes: int) -> DataFrame:
    """Spanning links ``(a, b)`` inside each group of ``members`` (grp, id, payload binary)."""
    plain = members.select("grp", "id", "payload")
    blocks = stored(members.groupBy("grp").agg(F.ceil(F.sum(F.length("payload") + 64) / block_bytes).alias("blocks"),
                                               F.count("*").alias("n")).where("blocks > 1"), "blocks")

    def run(rows: DataFrame) -> DataFrame:
        def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in runs_by_key(batches, "key"):
                ids = group.column("id").to_pylist()
                if len(ids) > 1:
                    found = list(_spanning(len(ids), make(group.column("payload").to_pylist())))
                    if found:
                        yield pa.RecordBatch.from_pydict({"a": pa.array([ids[i] for i, _ in found], pa.int64()),
                                                          "b": pa.array([ids[j] for _, j in found], pa.int64())})

        return (rows.select(F.xxhash64("grp", "block").alias("key"), "id", "payload")
                .repartition("key").sortWithinPartitions("key", "id").mapInArrow(link, "a bigint, b bigint"))

    if blocks.isEmpty():
        return run(plain.withColumn("block", F.lit(0)))
    spread = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30))
    cut = stored(plain.join(F.broadcast(blocks) if blocks.count() < 100_000 else blocks, "grp", "left").select(
        "grp", "id", "payload", F.coalesce("blocks", F.lit(1)).alias("blocks"),
        (spread < F.lit(float(ANCHORS << 30)) / F.coalesce("n", F.lit(1))).alias("anchor")), "cut")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    first = stored(run(cut.where("blocks = 1 or not anchor").withColumn("block", own).drop("anchor", "blocks").unionByName(
        cut.where("blocks > 1 and anchor").withColumn("block", every).drop("anchor", "blocks"))), "links")
    # In cut groups, whoever is not in the largest part meets every other member once more.
    part = components(first)
    placed = (cut.where("blocks > 1").select("grp", "id", F.length("payload").alias("size")).join(part, F.col("id") == F.col("node"), "left")
              .select("grp", "id", "size", F.coalesce("component", "id").alias("part")))
    sizes = placed.groupBy("grp", "part").agg(F.count("*").alias("count"), F.sum(F.col("size") + 64).alias("bytes"))
    largest = sizes.groupBy("grp").agg(F.max(F.struct("count", "part", "bytes")).alias("main"), F.sum("bytes").alias("bytes"))
    half = block_bytes / 2
    halves = stored(largest.select("grp", F.col("main.part").alias("main"), F.ceil((F.col("bytes") - F.col("main.bytes")) / half).alias("apart"),
                                   F.ceil(F.col("main.bytes") / half).alias("linked")).where("apart > 0"), "halves")
    if halves.isEmpty():
        return first
    # Half blocks of members apart are numbered from 0, those of the largest part follow; the latter do not meet each other.
    dealt = placed.join(F.broadcast(halves) if halves.count() < 100_000 else halves, "grp").withColumn("out", F.col("part") != F.col("main")).select(
        "grp", "id", F.when(F.col("out"), F.pmod(F.xxhash64("id"), "apart")).otherwise(F.col("apart") + F.pmod(F.xxhash64("id"), "linked")).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.when(F.col("out"), F.col("apart") + F.col("linked")).otherwise(F.col("apart")) - 1)).alias("met"))
    pairs = dealt.where("own != met").select("grp", "id", F.xxhash64(F.least("own", "met"), F.greatest("own", "met")).alias("block"))
    return first.unionByName(run(pairs.join(cut.where("blocks > 1").select("grp", "id", "payload"), ["grp", "id"])))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5,
                    percent: int = 80, miss_probability: float = 1e-3, block_bytes: int = 32 << 20) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when 100 * intersection >= ``percent`` * union of
    their shingle sets.  ``component_id`` is the smallest id reachable by links,
    and ``kept`` marks that document.  Texts that are null or without words link
    with nothing.  Ids should be unique: rows that share one count as one document, so what
    links to either is joined with both.  Rows with a null id keep a null component and are
    kept.  Other columns are ignored.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"doc_id": batch.column(0), "n_shingles": [], "content": [], "signature": []}
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, shingle_words)
                out["n_shingles"].append(len(found))
                out["content"].append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                out["signature"].append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("signature", pa.binary())]))

    bound_text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(sign, "doc_id bigint, n_shingles bigint, content binary, signature binary"), "signatures")
    classes = stored(signed.where("content is not null and doc_id is not null")
                     .groupBy("content").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")

    width = 4 * BAND_HASHES
    bands = classes.select("id", F.posexplode(F.array(*[
        F.xxhash64(F.substring("signature", 1 + i * width, width), F.lit(i)) for i in range(HASHES // BAND_HASHES)])).alias("i", "grp"))
    # Buckets with the same members are compared once.
    buckets = (bands.groupBy("grp").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("who")).where("n > 1")
               .groupBy("n", "who").agg(F.min("grp").alias("grp")).select("grp"))
    candidates = (bands.join(buckets, "grp").join(classes.select("id", F.col("signature").alias("payload")), "id")
                  .select("grp", "id", "payload"))
    least = least_matches(percent / 100, miss_probability)
    clusters = stored(components(_links(candidates, lambda p: _by_signature(p, least), block_bytes)), "clusters")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([shingle_set(t, shingle_words).tobytes() for t in batch.column(2).to_pylist()], pa.binary())],
                names=["grp", "id", "payload"])

    members = (texts.join(small_side(clusters), F.col("doc_id") == F.col("node"))
               .select(F.col("component").alias("grp"), F.col("doc_id").alias("id"), "text")
               .mapInArrow(full_sets, "grp bigint, id bigint, payload binary"))
    joined = components(_links(members, lambda p: _by_sets(p, percent), block_bytes))

    found = classes.select("content", "id").join(joined, F.col("id") == F.col("node"), "left").select(
        "content", F.coalesce("component", "id").alias("component"))
    out = signed.drop("signature").join(found, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
