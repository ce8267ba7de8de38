"""The change feed as a stream, upserted into the client table per micro-batch.

The stored table keeps two bookkeeping columns per record, the
``changed_at`` and ``change_seq`` of the change it last took.  A micro-batch
first reduces its changes to one winner per record, then a winner replaces
the stored row only if it is newer than the stored change, so the final
table does not depend on how the feed is split or in which order files
arrive, and replaying a micro-batch changes nothing.  Records that never
changed have no bookkeeping and take any change, even one older than their
``updated_at``.

With ``subjects`` (a table of requested identifiers) every accepted row whose
identifier is requested is masked before it is written, so no unmasked row
of a requested subject is ever stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from redacta import workspace
from redacta.config import DEFAULT_CONFIG, ErasureConfig
from redacta.operators.changes import as_table_rows, winning_changes
from redacta.operators.masking import mask_columns
from redacta.operators.upsert import publish, reject_null_keys, stage_merge, upsert
from redacta.sources.tables import bucket_of, with_table_buckets

APPLIED_AT = "applied_changed_at"
APPLIED_SEQ = "applied_change_seq"

CHANGE_SCHEMA = ("change_seq bigint, token_id string, ssn string, rg string, name string, "
                 "fancy_name string, contact_name string, gender string, birthday date, "
                 "inscricao_municipal int, address string, number string, complement string, "
                 "zip_code int, ibge_code int, changed_at timestamp_ntz, source string")


def with_bookkeeping(table: DataFrame) -> DataFrame:
    """A client table with empty change bookkeeping, ready for streamed upserts."""
    return (table.withColumn(APPLIED_AT, F.lit(None).cast("timestamp_ntz"))
            .withColumn(APPLIED_SEQ, F.lit(None).cast("bigint")))


def mask_requested(rows: DataFrame, subjects: DataFrame | None, config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mask rows whose identifier is in ``subjects`` (column ``ssn``)."""
    if subjects is None:
        return rows
    flagged = subjects.select(F.col("ssn").alias("_req")).distinct().withColumn("_hit", F.lit(True))
    joined = rows.join(flagged, rows[config.subject] == flagged["_req"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return mask_columns(joined, config, when=hit).drop("_req", "_hit").select(*rows.columns)


def merge_micro_batch(current: DataFrame, winners: DataFrame,
                      config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current rows of the touched buckets with newer winning changes applied."""
    stored = current.select(config.key, F.col(APPLIED_AT).alias("_at"), F.col(APPLIED_SEQ).alias("_seq"))
    newer = (winners.join(stored, config.key, "left")
             .filter(F.col("_at").isNull() |
                     (F.struct("changed_at", "change_seq") > F.struct(F.col("_at"), F.col("_seq")))))
    rows = as_table_rows(newer.withColumns({APPLIED_AT: F.col("changed_at"), APPLIED_SEQ: F.col("change_seq")}), current.columns)
    if config.bucket_column in current.columns and config.bucket_column not in rows.columns:
        rows = rows.withColumn(config.bucket_column, bucket_of(config.key, config.buckets))
    return upsert(current, rows.select(*current.columns), [config.key])


def apply_changes_batch(spark: SparkSession, changes: DataFrame, table_path: str, work_dir: str,
                        subjects: DataFrame | None = None, config: ErasureConfig = DEFAULT_CONFIG) -> None:
    """Upsert one micro-batch of changes into a bucketed client table (resumable)."""
    done = f"{work_dir}/_APPLIED"
    if workspace.exists(spark, done):
        return
    config = with_table_buckets(spark, table_path, config)
    win_path = f"{work_dir}/winners"
    if not workspace.is_complete(spark, win_path):
        # Masked before they are stored: no copy ever holds a requested subject's new data.
        winning = winning_changes(reject_null_keys(changes, [config.key]), config.key)
        mask_requested(winning, subjects, config).write.mode("overwrite").parquet(win_path)
    winners = spark.read.parquet(win_path)
    stage = f"{work_dir}/staged"
    stage_merge(spark, table_path, lambda cur: merge_micro_batch(cur, winners, config),
                winners.select(config.key), stage, config)
    publish(spark, stage, table_path)
    workspace.write_marker(spark, done)
    workspace.delete_own(spark, stage)
    workspace.delete_own(spark, win_path)


def change_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                  schema: str = CHANGE_SCHEMA, file_glob: str | None = None) -> DataFrame:
    """A stream of changes from the Parquet files of folder ``path`` (optionally matching ``file_glob``)."""
    reader = spark.readStream.format("parquet").schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path)


def stream_changes(stream: DataFrame, table_path: str, work_dir: str, checkpoint: str,
                   subjects: DataFrame | None = None, config: ErasureConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start applying a change stream to the table; processes the available backlog and stops."""
    spark = stream.sparkSession

    def run(batch: DataFrame, epoch_id: int) -> None:
        apply_changes_batch(spark, batch, table_path, f"{work_dir}/epoch={epoch_id}", subjects, config)

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
