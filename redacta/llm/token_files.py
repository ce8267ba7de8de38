"""Binary token files: fixed-size blocks of ids, split into byte planes and compressed.

Documents are range-partitioned by id, so file k holds the k-th stretch of the
corpus.  Each file is a run of blocks, one after the other, and an index::

    block   one zstandard frame per byte plane (all lowest bytes, all next bytes, ...)
    index   zstandard frame of JSON: shard, id width, [offset, ids, plane sizes] per
            block and [document id, tokens] per document
    end     length of the index (8 bytes, little-endian) and the mark ``TKP1``

A line feed follows every block and the end mark.  Bytes of equal weight differ
less than neighbouring bytes of an id, so planes compress better than ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redacta.llm.byte_bpe import encode_pieces, text_groups
from redacta.llm.common import bound_text_batches

MARK = b"TKP1"
BLOCK_IDS = 1 << 18
#: Pieces that a worker remembers.
CACHED_PIECES = 600_000
#: Characters encoded together.
ENCODED_CHARS = 1_000_000
#: Text bytes whose ids go to one file; a reader holds one file in memory.
FILE_TEXT_BYTES = 64 << 20


class PieceEncoder:
    """A ``tokenizers`` byte-level BPE that remembers the ids of the pieces it has met."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, ``width`` little-endian bytes an id."""
        def coded(words: list[str]) -> list[bytes]:
            known = self.known
            if len(known) > CACHED_PIECES:
                known.clear()
            ids = list(map(known.get, words))
            new = [i for i, found in enumerate(ids) if found is None]
            for i, made in zip(new, self.tokenizer.encode_batch_fast([words[i] for i in new], add_special_tokens=False)):
                ids[i] = known[words[i]] = np.array(made.ids, f"<u{self.width}").tobytes()
            return ids

        return encode_pieces(texts, coded, self.width)


@lru_cache(maxsize=1)
def encoder(definition: str) -> PieceEncoder:
    """One encoder per worker process."""
    return PieceEncoder(definition)


def planes(ids: bytes, width: int) -> list[bytes]:
    """The block's byte planes, compressed: every first byte, every second byte, and so on."""
    table = np.frombuffer(ids, np.uint8).reshape(-1, width)
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(np.ascontiguousarray(table[:, i])) for i in range(width)]


def unplanes(data: bytes, sizes: list[int], count: int) -> np.ndarray:
    table = np.empty((count, len(sizes)), np.uint8)
    unpack, at = zstandard.ZstdDecompressor(), 0
    for i, size in enumerate(sizes):
        table[:, i] = np.frombuffer(unpack.decompress(data[at:at + size]), np.uint8)
        at += size
    return table.reshape(-1).view(f"<u{len(sizes)}")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write the ids in ascending id order.

    A null text counts as empty (its document is the end id alone).  Null ids
    come first; rows that repeat an id stand side by side.  Other columns are
    ignored.  The tokenizer file is read on the driver; its size is fixed.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        width = words.width
        end = int(end_id).to_bytes(width, "little")
        shard, offset = TaskContext.get().partitionId(), 0
        chunks, listed, held = [], [], bytearray()

        def row(data: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["data"])

        def block(size: int) -> pa.RecordBatch:
            nonlocal offset
            packed = planes(bytes(held[:size]), width)
            del held[:size]
            chunks.append([offset, size // width, [len(p) for p in packed]])
            offset += sum(map(len, packed)) + 1
            return row(b"".join(packed))

        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for group in text_groups([t or "" for t in batch.column(1).to_pylist()], ENCODED_CHARS):
                for name, ids in zip(names[at:], words.encode(group)):
                    held += ids + end
                    listed.append([name, len(ids) // width + 1])
                at += len(group)
                while len(held) >= BLOCK_IDS * width:
                    yield block(BLOCK_IDS * width)
        if listed:
            if held:
                yield block(len(held))
            index = zstandard.compress(json.dumps({"shard": shard, "width": width, "chunks": chunks, "docs": listed}).encode())
            yield row(index + len(index).to_bytes(8, "little") + MARK)

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    (texts.repartitionByRange(int(size // FILE_TEXT_BYTES) + 1, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "data binary").select(F.col("data").cast("string"))  # the cast keeps the bytes as they are
     .write.option("lineSep", "\n").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``shard, position, doc_id, n_tokens, ids`` per document of the files under ``path``.

    ``position`` counts the ids before the document in its file; ``ids`` holds 4
    little-endian bytes an id.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("content"):
                data = value.as_buffer()
                if not len(data):
                    continue
                data = memoryview(data)
                if bytes(data[-5:-1]) != MARK:
                    raise ValueError("not a complete token file")
                size = int.from_bytes(data[-13:-5], "little")
                index = json.loads(zstandard.decompress(data[-13 - size:-13]))
                listed, at, position, held = index["docs"], 0, 0, np.empty(0, "<u4")
                for offset, count, sizes in index["chunks"]:
                    ids = unplanes(data[offset:offset + sum(sizes)], sizes, count)
                    held, out, used = np.concatenate([held, ids]).astype("<u4"), [], 0
                    while at < len(listed) and used + listed[at][1] <= len(held):
                        name, n = listed[at]
                        out.append((index["shard"], position, name, n, held[used:used + n].tobytes()))
                        used, at, position = used + n, at + 1, position + n
                    held = held[used:]
                    if out:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 4 + (pa.binary(),))],
                            names=["shard", "position", "doc_id", "n_tokens", "ids"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "shard bigint, position bigint, doc_id bigint, n_tokens bigint, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Replace ``shard`` and ``position`` by ``start``, the ids of all documents before it.

    Only one row per file is summed in order.
    """
    sizes = documents.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("base"))
    return documents.join(bases, "shard").withColumn("start", F.col("base") + F.col("position")).drop("shard", "position", "base")
