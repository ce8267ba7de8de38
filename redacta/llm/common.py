"""Helpers shared by the corpus operators: stored intermediates and checked broadcasts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta import workspace

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows of two or three fixed-width columns that a broadcast may hold: at most some 100 MB.
BROADCAST_ROWS = 2_000_000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts that a Python worker gets at once.  They are long, so the usual 10,000 rows would take
#: some hundred MB in each worker and as much in the executor's buffers.
TEXT_ROWS = 1000


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, shuffle files are deleted as soon as the action that made them ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def bound_text_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``TEXT_ROWS`` rows; a smaller limit stays.

    Spark reads the setting when a query runs, which is after its operator has returned, so it stays set.
    """
    now = int(spark.conf.get(ARROW_ROWS, "10000"))
    if not 0 < now <= TEXT_ROWS:
        spark.conf.set(ARROW_ROWS, str(TEXT_ROWS))


def release_memory() -> None:
    """In a Python worker, give memory that is free again back to the system.

    Workers outlive their tasks, and neither Arrow's pool nor the C library returns it by itself.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: a lost executor costs at most the tasks after the
    stored table, and no step is computed twice.
    """
    spark = df.sparkSession
    path = workspace.new_run_dir(spark, label)
    with short_lived_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` (stored, narrow, fixed-width) marked for broadcast if its row count allows it.

    Beyond ``BROADCAST_ROWS`` it is returned as it is, and the join shuffles.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def runs_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole runs of equal ``key`` from batches sorted by it, across batch borders."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = 0
        for i in [*(j + 1 for j in (keys[1:] != keys[:-1]).nonzero()[0]), len(keys)]:
            if i == start:
                continue
            if held and keys[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, i - start))
            start = i
    if held:
        yield pa.Table.from_batches(held)
