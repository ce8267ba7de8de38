"""Writes of the bucketed layout share out what is too large for one task."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import functions as F

from redacta.config import DEFAULT_CONFIG
from redacta.operators.upsert import write_back
from redacta.sources.tables import buckets_for_bytes, write_bucketed
from redacta.workspace import write_text


def _files(table: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(table.removeprefix("file:")) for name in names)


def test_large_buckets_are_written_by_several_tasks(spark, scratch):
    config, table, size = replace(DEFAULT_CONFIG, buckets=1), f"{scratch}/clients", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 20000, 1, 8).select(F.concat(F.lit("t"), "id").alias("token_id"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
    spark.conf.set(size, "200k")
    try:
        write_bucketed(rows, table, config)
        assert _files(table) > 1
        write_back(spark, table, rows.withColumn("name", F.upper("name")), work_dir=f"{scratch}/work", config=config)
        assert _files(table) > 1
    finally:
        spark.conf.unset(size)
    stored = spark.read.parquet(table)
    assert (stored.count(), stored.filter("name = upper(name)").select("token_id").distinct().count()) == (20000, 20000)


def test_small_tables_get_several_buckets():
    mb = 1 << 20
    assert [buckets_for_bytes(n * mb) for n in (0, 6, 60, 600, 6400)] == [1, 1, 8, 16, 100]
