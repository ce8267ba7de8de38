"""Web archives: WARC files with revisit records, and their externally merged capture index.

Each write task makes one WARC file.  Its captures, sorted by URL key and time,
are a run.  Runs are cut at common key ranges, and each range merges its share of all
runs with a loser tree, which gives one globally ordered history of captures.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import islice
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta.llm.common import BROADCAST_ROWS, runs_by_key, stored

#: Payloads shorter than this are stored in full every time.
LEAST_REVISIT = 1000
#: Longer pages go to files of fewer records, as a reader holds a whole file: at most 1 GB of short pages,
#: and of long ones as much unless they pass 10 MB each.
LONG_PAGE, SHORT_RECORDS, LONG_RECORDS = 50_000, 20_000, 100
#: Captures that one merge range holds, about.
RANGE_CAPTURES = 50_000
END = "\r\n"


def _record(kind: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One WARC record; the two line ends after it are the file's record separator."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null fields are left out
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END), block)


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               time_col: str | None = None) -> None:
    """Write one record per row; the payload is the page in UTF-8 (null: empty).

    Of rows with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the largest id is
    written in full and the others refer to it.  Without ``time_col``, the id stands in as seconds since 1970.
    Null ids and URLs leave their fields out.  Rows that repeat an id are all written in full.
    """
    text = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    size = F.octet_length(text)
    # Short payloads get a key of their own, so that they neither match nor meet in one task.
    shared = F.when(size >= LEAST_REVISIT, F.sha1(text)).otherwise(F.concat(F.lit("-"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))))
    full = stored(pages.select(shared.alias("digest"), F.col(id_col).cast("bigint").alias("id")).where("digest not like '-%'")
                  .groupBy("digest").agg(F.max("id").alias("full_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    # A digest and an id take some 60 bytes a row.
    full = F.broadcast(full) if full.count() <= BROADCAST_ROWS // 4 else full
    time = F.col(time_col).cast("timestamp") if time_col else F.timestamp_seconds(F.coalesce(F.col(id_col), F.lit(0)))
    # Counted from 1970 without a zone, so that the session's time zone does not matter.
    utc = F.timestamp_add("SECOND", F.unix_seconds(time), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("string")
    named = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), text.alias("html"),
                         F.concat(F.replace(utc, F.lit(" "), F.lit("T")), F.lit("Z")).alias("time"),
                         F.sha1(text).alias("sha1"), shared.alias("digest"), size.alias("size")).join(full, "digest", "left")
    revisit = F.col("full_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("full_id"))
    fields = [("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">"))), ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
              ("WARC-Date", F.col("time")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
              ("X-Payload-Length", F.col("size").cast("string")),
              ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("full_id"), F.lit(">"))))]
    record = _record(F.when(revisit, "revisit").otherwise("response"), fields, F.when(revisit, "").otherwise(F.col("html")))
    for name, fits, records in (("short", F.col("size") <= LONG_PAGE, SHORT_RECORDS), ("long", F.col("size") > LONG_PAGE, LONG_RECORDS)):
        (named.where(fits).select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip")
         .option("maxRecordsPerFile", records).text(f"{path}/pages={name}"))


def read_records(stream: Any) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Header fields, block and offset of each record of an uncompressed WARC stream."""
    offset = 0
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {offset}")
        fields, size = {}, len(line)
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
            size += len(line)
        block = stream.read(int(fields["Content-Length"]))
        yield fields, block, offset
        offset += size + len(line) + len(block) + len(stream.read(4))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top down, then port, path and query."""
    parts = urlsplit((url or "").strip())
    host = re.sub(r"^www\d*\.", "", parts.netloc.rpartition("@")[2].lower()).partition(":")
    return ",".join(reversed(host[0].split("."))) + (f":{host[2]}" if host[2] else "") + ")" + (parts.path or "/") + (
        f"?{parts.query}" if parts.query else "")


CAPTURE = ("url_key string, time string, page_id bigint, run string, offset bigint, record_type string, payload_bytes bigint, "
           "payload_digest string, refers_to bigint")
_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every WARC file under ``path``, each file's sorted as one run.

    Length and digest of a response are those of the payload read; a revisit has those that it was written with.
    """
    def number(value: str | None) -> int | None:
        return int(value.removeprefix("<urn:page:").removesuffix(">")) if value else None

    def payload(fields: dict[str, str], block: bytes) -> tuple[int, str]:
        if fields["WARC-Type"] == "response":
            return len(block), hashlib.sha1(block).hexdigest()
        return int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    rows = [(url_key(f.get("WARC-Target-URI")), f.get("WARC-Date", ""), number(f.get("WARC-Record-ID")), run, offset,
                             f["WARC-Type"], *payload(f, block), number(f.get("WARC-Refers-To"))) for f, block, offset in read_records(stream)]
                if rows:
                    yield _batch(sorted(rows, key=_order), CAPTURE)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, CAPTURE)


def _order(row: tuple) -> tuple:
    """Key of a capture; a missing page id comes first, and files settle ties."""
    return row[0], row[1], row[2] is not None, row[2] or 0, row[5], row[3], row[4]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted, non-empty runs with a loser tree.

    Every inner node keeps the loser of the match played there, so the next row costs one match per level.
    """
    k = len(runs)
    at = [0] * k
    heads: list[tuple] = [(0, *_order(run[0])) for run in runs]  # (1,) stands behind every row
    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1]
    while heads[best] != (1,):
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = (0, *_order(runs[best][at[best]])) if at[best] < len(runs[best]) else (1,)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2


INDEX = "part int, place bigint, " + CAPTURE


def capture_index(captures: DataFrame) -> DataFrame:
    """Captures of all runs in one order by URL key, time and page id: ``part``, ``place`` in it, and the capture.

    ``captures`` is stored.  Parts are ranges of the whole key, so one URL with very many captures spreads over several.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        runs = [list(zip(*(c.to_pylist() for c in run.columns))) for run in runs_by_key(batches, "run")]
        rows = merge_runs(runs) if runs else iter(())
        place = 0
        while chunk := [(part, place + i, *row) for i, row in enumerate(islice(rows, 10_000))]:
            yield _batch(chunk, INDEX)
            place += len(chunk)

    key = ["url_key", "time", "page_id"]
    return (captures.repartitionByRange(captures.count() // RANGE_CAPTURES + 1, *key)
            .sortWithinPartitions("run", *key, "record_type", "offset").mapInArrow(merge, INDEX))
