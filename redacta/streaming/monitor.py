"""Streams that keep small summaries up to date: queue intake and the ledger.

Both run as ``foreachBatch`` jobs whose writes are keyed by the micro-batch
id, so a replayed micro-batch overwrites its own output instead of counting
twice; the checkpoint makes sure no file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from redacta import workspace
from redacta.config import ErasureConfig
from redacta.operators.ledger import current_ledger
from redacta.operators.upsert import publish, stage_merge
from redacta.sources.requests import parse_deliveries
from redacta.sources.tables import bucket_of, with_table_buckets


def intake_batch(spark: SparkSession, batch: DataFrame, out: str, epoch_id: int) -> None:
    """Store one micro-batch's per-batch counts and its new (batch_no, message_id) pairs.

    A message counts once per receive batch: ids already stored by earlier
    micro-batches are removed with an anti join.  The stored pairs are
    partitioned by ``batch_no`` and micro-batch, so only the receive batches
    present in this micro-batch are read.
    """
    seen_path, part_path = f"{out}/seen", f"{out}/partials"
    if workspace.is_complete(spark, f"{part_path}/epoch={epoch_id}"):
        return
    p = parse_deliveries(batch)
    ids = p.select("batch_no", "message_id").distinct()
    present = [r["batch_no"] for r in ids.select("batch_no").distinct().collect()]
    if workspace.exists(spark, seen_path) and present:
        earlier = (spark.read.parquet(seen_path)
                   .filter(F.col("batch_no").isin(present) & (F.col("epoch") != epoch_id)).drop("epoch"))
        ids = ids.join(earlier, ["batch_no", "message_id"], "left_anti")
    (ids.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_no", "epoch").parquet(seen_path))
    new_ids = (spark.read.parquet(seen_path).filter(F.col("batch_no").isin(present) & (F.col("epoch") == epoch_id))
               .groupBy("batch_no").agg(F.count(F.lit(1)).alias("messages")))
    counts = p.groupBy("batch_no").agg(F.count(F.lit(1)).alias("deliveries"),
                                       F.count(F.when(~F.col("valid"), 1)).alias("malformed"),
                                       F.max("received_at").alias("last_received_at"))
    (counts.join(new_ids, "batch_no", "left").fillna(0, ["messages"])
     .write.mode("overwrite").parquet(f"{part_path}/epoch={epoch_id}"))


def intake_summary(spark: SparkSession, out: str) -> DataFrame:
    """Running totals per receive batch from the stored per-micro-batch counts."""
    return (spark.read.parquet(f"{out}/partials").groupBy("batch_no")
            .agg(F.sum("deliveries").cast("bigint").alias("deliveries"),
                 F.sum("malformed").cast("bigint").alias("malformed"),
                 F.sum("messages").cast("bigint").alias("messages"),
                 F.max("last_received_at").alias("last_received_at")))


def monitor_queue(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    spark = stream.sparkSession
    return (stream.writeStream.foreachBatch(lambda b, e: intake_batch(spark, b, out, e))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


LEDGER_SCHEMA = "hash string, status string, batch_no bigint, written_at timestamp_ntz"


def compact_ledger_batch(spark: SparkSession, batch: DataFrame, ledger_path: str, work_dir: str,
                         config: ErasureConfig) -> None:
    """Fold one micro-batch of status writes into the keyed ledger table.

    The touched buckets are recomputed as the current row over their stored
    rows plus the new writes, so an older write arriving late never replaces
    a newer one and a replay changes nothing.
    """
    if workspace.exists(spark, f"{work_dir}/_DONE"):
        return
    config = with_table_buckets(spark, ledger_path, config)
    inc_path = f"{work_dir}/incoming"
    if not workspace.is_complete(spark, inc_path):
        current_ledger(batch).write.mode("overwrite").parquet(inc_path)
    incoming = spark.read.parquet(inc_path)

    def merged_of(current: DataFrame) -> DataFrame:
        both = current.drop(config.bucket_column).unionByName(incoming)
        return current_ledger(both).withColumn(config.bucket_column, bucket_of(config.key, config.buckets))

    stage = f"{work_dir}/staged"
    stage_merge(spark, ledger_path, merged_of, incoming.select("hash"), stage, config,
                schema=f"{LEDGER_SCHEMA}, {config.bucket_column} int")
    publish(spark, stage, ledger_path)
    workspace.write_marker(spark, f"{work_dir}/_DONE")


def compact_ledger(stream: DataFrame, ledger_path: str, work_dir: str, checkpoint: str,
                   config: ErasureConfig) -> StreamingQuery:
    spark = stream.sparkSession
    return (stream.writeStream
            .foreachBatch(lambda b, e: compact_ledger_batch(spark, b, ledger_path, f"{work_dir}/epoch={e}", config))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
