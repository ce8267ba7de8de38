"""Streaming queries: change feed into the client table, queue intake, ledger compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redacta import workspace
from redacta.plans.drain import LEDGER_CONFIG
from redacta.queries.common import buckets_of, client_view, records, requests
from redacta.queries.oracle import PARSED_DELIVERIES_CTE
from redacta.sources.tables import BUCKETS_FILE, stream_source, write_bucketed
from redacta.streaming.changes import (
    APPLIED_AT, APPLIED_SEQ, change_stream, mask_requested, stream_changes, with_bookkeeping,
)
from redacta.streaming.drain import request_stream
from redacta.streaming.monitor import LEDGER_SCHEMA, compact_ledger, intake_summary, monitor_queue
from redacta.streaming.overdue import OVERDUE_SCHEMA, overdue_requests, write_overdue


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stream_changes(spark: SparkSession, folder: str, erase: bool, files_per_batch: int | None = None) -> DataFrame:
    run = workspace.new_run_dir(spark, "change-stream")
    subjects = None
    if erase:
        requests(spark, folder).select("ssn").filter("ssn IS NOT NULL").distinct() \
            .write.parquet(f"{run}/subjects")
        subjects = spark.read.parquet(f"{run}/subjects")
    table = f"{run}/clients"
    write_bucketed(mask_requested(with_bookkeeping(records(spark, folder)), subjects), table,
                   buckets=buckets_of(spark, folder, "pii_records"))
    path, files = stream_source(spark, folder, "pii_changes")
    stream = change_stream(spark, path, files_per_batch, file_glob=files)
    try:
        _finish(stream_changes(stream, table, f"{run}/work", f"{run}/checkpoint", subjects))
    finally:
        workspace.delete_own(spark, f"{run}/subjects")
    return client_view(spark.read.parquet(table).drop(APPLIED_AT, APPLIED_SEQ))


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The client table after streaming the change feed into it."""
    return _stream_changes(spark, folder, erase=False)


def stream_changes_with_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The client table after streaming the change feed while keeping requested subjects erased."""
    return _stream_changes(spark, folder, erase=True)


def stream_queue_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per receive batch: deliveries, malformed bodies, messages and last receive time."""
    run = workspace.new_run_dir(spark, "queue-monitor")
    _finish(monitor_queue(_delivery_stream(spark, folder), f"{run}/summary", f"{run}/checkpoint"))
    return intake_summary(spark, f"{run}/summary")


def _delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    path, files = stream_source(spark, folder, "request_messages")
    return request_stream(spark, path, file_glob=files)


def _status_stream(spark: SparkSession, folder: str) -> DataFrame:
    path, files = stream_source(spark, folder, "status_log")
    return request_stream(spark, path, schema=LEDGER_SCHEMA, file_glob=files)


def stream_overdue_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests without a final status 15 days after they were sent, found while queue and ledger stream in."""
    run = workspace.new_run_dir(spark, "overdue")
    alarms = overdue_requests(_delivery_stream(spark, folder), _status_stream(spark, folder))
    _finish(write_overdue(alarms, f"{run}/alarms", f"{run}/checkpoint"))
    return spark.read.schema(OVERDUE_SCHEMA).parquet(f"{run}/alarms")


def stream_ledger_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The current status per request id, maintained from a stream of status writes."""
    run = workspace.new_run_dir(spark, "ledger-stream")
    ledger = f"{run}/ledger"
    workspace.make_dir(spark, ledger)
    workspace.write_text(spark, f"{ledger}/{BUCKETS_FILE}", str(buckets_of(spark, folder, "status_log", LEDGER_CONFIG)))
    _finish(compact_ledger(_status_stream(spark, folder), ledger, f"{run}/work", f"{run}/checkpoint", LEDGER_CONFIG))
    return (spark.read.schema(f"{LEDGER_SCHEMA}, {LEDGER_CONFIG.bucket_column} int").parquet(ledger)
            .select("hash", "status", "batch_no", "written_at"))


STREAM_QUEUE_MONITOR_SQL = f"""
WITH {PARSED_DELIVERIES_CTE}
SELECT batch_no, count(*) AS deliveries, count(*) FILTER (WHERE NOT valid) AS malformed,
       count(DISTINCT message_id) AS messages, max(received_at) AS last_received_at
FROM deliveries GROUP BY batch_no
"""

# Both streams have passed a deadline when the slower one has, less a day for late events.
STREAM_OVERDUE_REQUESTS_SQL = f"""
WITH RECURSIVE {PARSED_DELIVERIES_CTE},
sent AS (SELECT DISTINCT Hash AS hash, sent_at::DATE AS day FROM valid_requests WHERE Hash IS NOT NULL),
finals AS (SELECT hash, written_at FROM status_log WHERE status IN ('SUCESSO', 'FALHA')),
passed AS (SELECT least((SELECT max(sent_at) FROM valid_requests WHERE Hash IS NOT NULL), (SELECT max(written_at) FROM finals)) - INTERVAL 1 DAY AS until),
lives AS (SELECT hash, min(day) AS sent_on FROM sent GROUP BY hash
          UNION ALL SELECT l.hash, min(s.day) FROM lives l JOIN sent s ON s.hash = l.hash AND s.day > l.sent_on + 15 GROUP BY l.hash)
SELECT hash, sent_on, sent_on + 15 AS due_on FROM lives l
WHERE sent_on + 16 < (SELECT until FROM passed)
  AND NOT EXISTS (SELECT 1 FROM finals f WHERE f.hash = l.hash AND f.written_at::DATE BETWEEN l.sent_on AND l.sent_on + 15)
"""
