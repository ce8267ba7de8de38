"""Byte-level BPE encoding and decoding from a rank file, with vectorised pre-tokenisation.

The split of a text into pieces (contractions, words, numbers, other signs,
white space) is found without regular expressions.  Each character's kind
stands for a function from reader state to reader state; composing functions is
associative, so the state before every character comes from a blocked prefix
scan over arrays.  The pieces are then merged pair by pair, lowest rank first,
and remembered, since corpora repeat their words.  Where each piece begins, in
the text and among the ids, can be kept, so that any part of a text is decoded
from its own ids alone.
"""

from __future__ import annotations

import base64
import heapq
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta.llm import codepoints
from redacta.llm.common import bound_text_batches, release_memory
from redacta.llm.hashing import SAFE_LENGTH, slice_hashes

#: Characters encoded together, and pieces remembered by each worker.
BATCH_CHARS, CACHED_PIECES = 500_000, 100_000
#: Bytes from which a piece is merged with a heap instead of a scan.
LONG_PIECE = 200

# Reader states: what the last character belongs to.
NONE, LETTERS, NUMBERS, OTHERS, AFTER_SPACE, AFTER_WHITE, ONE_LEFT, TWO_LEFT = range(8)
# Character kinds; LAST_* is white space directly before a visible character, SHORT and LONG an
# apostrophe that could open a contraction of one or two letters.
START, LETTER, NUMBER, OTHER, SPACE, WHITE, LAST_SPACE, LAST_WHITE, SHORT, LONG = range(10)


def _step(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO_LEFT: ONE_LEFT, ONE_LEFT: NONE}.get(state, LETTERS)
    if kind in (SHORT, LONG) and state not in (OTHERS, AFTER_SPACE):
        return ONE_LEFT if kind == SHORT else TWO_LEFT
    return {START: NONE, NUMBER: NUMBERS, SPACE: AFTER_SPACE, LAST_SPACE: AFTER_SPACE,
            WHITE: AFTER_WHITE, LAST_WHITE: AFTER_WHITE}.get(kind, OTHERS)


def _begins(state: int, kind: int) -> bool:
    """Whether a character of this kind begins a piece after that state."""
    if kind in (SPACE, WHITE, LAST_SPACE, LAST_WHITE):
        return state not in (AFTER_SPACE, AFTER_WHITE) or kind in (LAST_SPACE, LAST_WHITE)
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return False
    joined = {LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, OTHERS)
    return kind == START or state not in (joined, AFTER_SPACE)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, bytes, bytes, bytes]:
    """Function number per kind; then, as 256-byte tables, the composition of two functions, what
    each function makes of NONE, and ``_begins``.  Two numbers under 16 share one byte as an index."""
    found = list(dict.fromkeys(tuple(_step(s, k) for s in range(8)) for k in range(10)))
    gens = found[:]
    for f in found:  # grows until closed under composition, at 14 functions
        found += [h for g in gens if (h := tuple(g[s] for s in f)) not in found]
    at = {f: i for i, f in enumerate(found)}
    compose, begins = bytearray(256), bytearray(256)
    for i, f in enumerate(found):
        for j, g in enumerate(found):
            compose[i << 4 | j] = at[tuple(g[s] for s in f)]
    for state in range(8):
        for kind in range(10):
            begins[state << 4 | kind] = _begins(state, kind)
    return (np.array([at[tuple(_step(s, k) for s in range(8))] for k in range(10)], np.uint8), bytes(compose),
            bytes(f[NONE] for f in found).ljust(256), bytes(begins))


def _lookup(table: bytes, index: np.ndarray) -> np.ndarray:
    return np.frombuffer(index.tobytes().translate(table), np.uint8).reshape(index.shape)


def _scan(codes: np.ndarray, compose: bytes, width: int = 128) -> np.ndarray:
    """Composition of all functions up to each place, by blocks of ``width``."""
    rows = -(-len(codes) // width)
    grid = np.ascontiguousarray(np.resize(codes, rows * width).reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = _lookup(compose, grid[i - 1] << 4 | grid[i])
    if rows > 1:
        before = _scan(grid[-1], compose, width)[:-1]
        grid[:, 1:] = _lookup(compose, before << 4 | grid[:, 1:])
    return grid.T.reshape(-1)[:len(codes)]


def piece_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces begin; ``texts`` holds the place of one separator character before each text."""
    kinds = np.array([OTHER, LETTER, NUMBER, WHITE], np.uint8)[codepoints.classes()[points]]
    kinds[texts] = START
    white = kinds == WHITE
    last = white & np.append(~white[1:] & (kinds[1:] != START), False)
    kinds[white & (points == 32)] = SPACE
    kinds[last] += LAST_SPACE - SPACE
    quote = np.flatnonzero((points == 39) & (kinds == OTHER))
    ahead = np.append(points, [0, 0])
    one, two = ahead[quote + 1], ahead[quote + 2]
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kinds[quote[((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))]] = LONG
    functions, compose, result, begins = _tables()
    state = np.append(np.uint8(NONE), _lookup(result, _scan(functions[kinds], compose)[:-1]))
    return np.flatnonzero(_lookup(begins, state << 4 | kinds))


def encode_pieces(texts: list[str], coded: Callable[[list[str]], list[bytes]], width: int,
                  places: list[tuple[np.ndarray, np.ndarray]] | None = None) -> list[bytes]:
    """Each text's ids, ``width`` bytes an id; ``coded`` gives those of a list of different pieces.

    Equal pieces are found by their 64-bit hashes, coded once, and spread over
    the texts by array operations.  A list given as ``places`` receives, for each text, the
    character and the id at which each of its pieces begins.
    """
    joined = "\0" + "\0".join(texts)
    points = codepoints.code_points(joined).copy()
    marks = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts = piece_starts(points, marks[:-1])
    points[marks[:-1]] = sys.maxunicode + 1  # unlike any character of a text
    ends = np.append(starts[1:], len(points))
    _, first, which = np.unique(slice_hashes(points, starts, ends), return_index=True, return_inverse=True)
    # Long regular strings can differ and have one hash: those unlike the first of their hash are coded by themselves.
    alone = [i for i in np.flatnonzero(ends - starts >= SAFE_LENGTH)
             if not np.array_equal(points[starts[i]:ends[i]], points[starts[j := first[which[i]]]:ends[j]])]
    which[alone] = len(first) + np.arange(len(alone))
    first = np.append(first, alone).astype(np.int64)
    ids = coded([joined[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist())])
    sizes = np.array([len(i) // width for i in ids])
    sizes[which[0]] = 0  # the separators are no pieces
    table = np.frombuffer(b"".join(ids), f"<u{width}")
    offsets = np.cumsum([0, *(len(i) // width for i in ids)])[:-1]
    each = sizes[which]
    upto = np.append(0, np.cumsum(each))
    out = table[np.repeat(offsets[which] - upto[:-1], each) + np.arange(upto[-1])]
    bounds = np.searchsorted(starts, marks)
    cuts = upto[bounds].tolist()
    if places is not None:
        places += [(starts[a + 1:b] - mark - 1, upto[a + 1:b] - cut) for a, b, mark, cut in zip(bounds, bounds[1:], marks, cuts)]
    return [out[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


class Vocabulary:
    """Ranks of byte strings, read from the lines ``base64 rank`` of a rank file."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        size = max(self.ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank first and leftmost among equals."""
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        if size > LONG_PIECE:
            return self._merge_long(piece)
        none = len(self.tokens)
        parts = [piece[i:i + 1] for i in range(size)]
        pairs = [ranks.get(piece[i:i + 2], none) for i in range(size - 1)]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap, whose time stays near-linear for very long pieces."""
        ranks, size = self.ranks, len(piece)
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i, 2) for i in range(size - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, length = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= size or len(parts[i]) + len(parts[j]) != length:
                continue  # one of the parts has changed since
            parts[i] += parts[j]
            parts[j] = None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (r := ranks.get(parts[i] + parts[k])) is not None:
                    heapq.heappush(heap, (r, i, len(parts[i]) + len(parts[k])))
            if (h := before[i]) >= 0 and (r := ranks.get(parts[h] + parts[i])) is not None:
                heapq.heappush(heap, (r, h, len(parts[h]) + len(parts[i])))
        return [ranks[p] for p in parts if p is not None]

    def encode(self, texts: list[str], places: list[tuple[np.ndarray, np.ndarray]] | None = None) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; ``places`` as in ``encode_pieces``."""
        def coded(words: list[str]) -> list[bytes]:
            known = self.known
            if len(known) > CACHED_PIECES:
                known.clear()
            ids = list(map(known.get, words))
            for i, word in enumerate(words):
                if ids[i] is None:
                    ids[i] = known[word] = array("I", self.merge(word.encode())).tobytes()
            return ids

        return encode_pieces(texts, coded, 4, places)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> Vocabulary:
    """One vocabulary per worker process, with the pieces it has met."""
    return Vocabulary(lines)


def text_groups(texts: list[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False,
           with_offsets: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` per row; ``ids`` is binary, 4 little-endian bytes an id.

    A null text counts as empty and has no ids.  Ids may be null or repeat;
    every row is encoded by itself.  ``with_decoded`` adds what ``decode`` would, without a second
    worker for each task.  ``with_offsets`` adds ``piece_chars`` and ``piece_ids``, the character and the id
    at which each piece begins, for ``decode_part``.  Other columns are ignored.  The rank file
    is read on the driver and broadcast (its size is fixed, about 1 MB).
    """
    bound_text_batches(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            at = 0
            for group in text_groups(texts):
                places = [] if with_offsets else None
                ids = words.encode(group, places)
                out = {"doc_id": batch.column(0).slice(at, len(ids)), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                       "ids": pa.array(ids, pa.binary())}
                if with_decoded:
                    out["decoded"] = pa.array(list(map(words.decode, ids)), pa.binary())
                if with_offsets:
                    for i, name in enumerate(("piece_chars", "piece_ids")):
                        out[name] = pa.array([p[i] for p in places], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(out)
                at += len(ids)
            release_memory()
        words.known.clear()  # the worker may serve other operators next
        release_memory()

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids binary" + ", decoded binary" * with_decoded
        + ", piece_chars array<int>, piece_ids array<int>" * with_offsets)


def _decoded(spark: SparkSession, ranks_path: str, ids: Column) -> Column:
    with open(ranks_path, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def run(ids: pd.Series) -> pd.Series:
        return ids.map(vocabulary(lines.value).decode, na_action="ignore")

    return run(ids)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The frame of ``encode`` with a further binary column ``decoded``, the text's UTF-8 bytes."""
    return encoded.withColumn("decoded", _decoded(encoded.sparkSession, ranks_path, F.col("ids")))


def ids_between(start: Column, end: Column) -> Column:
    """``from_id, to_id, from_char``: the ids whose pieces cover the characters from ``start`` up to ``end``.

    Reads the columns that ``encode`` adds with ``with_offsets``.  Places count from 0, ``end`` is exclusive.
    """
    first = F.greatest(F.size(F.filter("piece_chars", lambda c: c <= start)), F.lit(1)) - 1
    after = F.size(F.filter("piece_chars", lambda c: c < end))
    return F.struct(F.coalesce(F.get("piece_ids", first), F.lit(0)).alias("from_id"),
                    F.coalesce(F.get("piece_ids", after).cast("bigint"), F.col("n_tokens")).alias("to_id"),
                    F.coalesce(F.get("piece_chars", first), F.lit(0)).alias("from_char"))


def decode_part(encoded: DataFrame, ranks_path: str, start: Column, end: Column) -> DataFrame:
    """The frame of ``encode`` with offsets and a string column ``part``, the text from ``start`` up to ``end``.

    Only the ids of the pieces that hold these characters are decoded.  Places
    outside the text are cut off, an empty range gives an empty string, and a null place gives null.
    """
    low, high = F.when(start < 0, 0).otherwise(start).cast("int"), end.cast("int")
    found = ids_between(low, high)
    wanted = F.when(low < high, F.substring("ids", found["from_id"] * 4 + 1, ((found["to_id"] - found["from_id"]) * 4).cast("int"))).when(
        low >= high, F.lit(b""))
    text = _decoded(encoded.sparkSession, ranks_path, wanted).cast("string")
    return encoded.withColumn("part", F.substring(text, low - found["from_char"] + 1, F.greatest(high - low, F.lit(0))))
