"""Table scans and the bucketed layout of client tables written by the library."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta import workspace
from redacta.config import DEFAULT_CONFIG, ErasureConfig

BUCKETS_FILE = "_BUCKETS"
TYPE_INFERENCE = "spark.sql.sources.partitionColumnTypeInference.enabled"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds the table ``name`` that ``load`` reads: the folder to watch, and which of its files.

    A table is one file beside those of other tables, or a folder of its own, all of whose files count.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return (path, None) if workspace.is_folder(spark, path) else (folder, f"{name}.parquet")


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` with partition values as text, exactly as its folders name them.

    Spark would read ``month=01`` as the number 1 and write it back as ``month=1``, beside the old folder.
    """
    before = spark.conf.get(TYPE_INFERENCE, "true")
    spark.conf.set(TYPE_INFERENCE, "false")
    try:
        return spark.read.parquet(path)
    finally:
        spark.conf.set(TYPE_INFERENCE, before)


def bucket_of(key: str, buckets: int):
    """Storage partition of a record key: a stable hash modulo the bucket count."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def buckets_for_bytes(size: int, config: ErasureConfig = DEFAULT_CONFIG) -> int:
    """Bucket count for a table of ``size`` bytes."""
    n = max(-(-size // config.target_bucket_bytes), min(16, -(-size // config.least_bucket_bytes)))
    return int(max(1, n))


def write_bucketed(df: DataFrame, path: str, config: ErasureConfig = DEFAULT_CONFIG,
                   mode: str = "errorifexists", buckets: int | None = None) -> int:
    """Store ``df`` partitioned by the hash bucket of its key; returns the bucket count.

    Rebalancing joins small buckets in one task and splits large ones over several, each of
    which adds a file.  The count is recorded in the table folder, and later upserts rewrite
    only the buckets whose keys they change.
    """
    n = config.buckets if buckets is None else buckets
    b = config.bucket_column
    out = df if b in df.columns else df.withColumn(b, bucket_of(config.key, n))
    (out.hint("rebalance", F.col(b))
        .write.mode(mode).partitionBy(b).parquet(path))
    workspace.write_text(df.sparkSession, f"{path.rstrip('/')}/{BUCKETS_FILE}", str(n))
    return n


def start_bucketed(spark: SparkSession, schema: str, path: str, config: ErasureConfig = DEFAULT_CONFIG) -> None:
    """An empty table in the bucketed layout; its one empty bucket keeps the columns."""
    spark.createDataFrame([], schema).write.parquet(f"{path.rstrip('/')}/{config.bucket_column}=0")
    workspace.write_text(spark, f"{path.rstrip('/')}/{BUCKETS_FILE}", str(config.buckets))


def with_table_buckets(spark: SparkSession, path: str, config: ErasureConfig = DEFAULT_CONFIG) -> ErasureConfig:
    """``config`` with the bucket count recorded by the table at ``path``.

    A guessed count would put updated rows beside the old ones, so a table without its record is refused.
    """
    text = workspace.read_text(spark, f"{path.rstrip('/')}/{BUCKETS_FILE}")
    if text is None:
        raise ValueError(f"{path} has no {BUCKETS_FILE} file; store the table with write_bucketed")
    return replace(config, buckets=int(text.strip()))
