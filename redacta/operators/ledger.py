"""The request status ledger: one current status per request id.

The status store's write log is compacted to the current row per id (latest
``written_at``, then greater ``batch_no``, then failure over success over in
progress).  A batch first marks its ids in progress, then records one final
status per id: success only when every report row of the id succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.config import FAILURE, IN_PROGRESS, SUCCESS
from redacta.functions.masking import status_rank
from redacta.operators.upsert import upsert

LEDGER_COLUMNS = ("hash", "status", "batch_no", "written_at")


def current_ledger(status_log: DataFrame) -> DataFrame:
    """Current row per hash from the write log; exact repeats change nothing.

    A grouped ``max`` over ``(written_at, batch_no, rank, status)`` reduces
    each id map-side before the shuffle.
    """
    packed = F.struct("written_at", "batch_no", status_rank("status").alias("rank"), "status")
    return (status_log.groupBy("hash").agg(F.max(packed).alias("_c"))
            .select("hash", F.col("_c.status").alias("status"), F.col("_c.batch_no").alias("batch_no"),
                    F.col("_c.written_at").alias("written_at")))


def in_progress_rows(requests: DataFrame, batch_no: int, request_id: str = "Hash") -> DataFrame:
    """``(hash, EM PROCESSO, batch_no)`` for each distinct non-null request id."""
    return (requests.select(F.col(request_id).alias("hash")).filter(F.col("hash").isNotNull()).distinct()
            .select("hash", F.lit(IN_PROGRESS).alias("status"), F.lit(batch_no).cast("bigint").alias("batch_no"),
                    F.localtimestamp().alias("written_at")))


def final_status_rows(report: DataFrame, batch_no, request_id: str = "Hash") -> DataFrame:
    """One final status per non-null request id of a report.

    ``batch_no`` is a number or a column of the report.
    """
    b = F.lit(batch_no) if isinstance(batch_no, int) else F.col(batch_no)
    rows = report.filter(F.col(request_id).isNotNull()).withColumn("_b", b.cast("bigint"))
    return (rows.groupBy(F.col(request_id).alias("hash"), F.col("_b").alias("batch_no"))
            .agg(F.bool_and(F.col("Status") == F.lit(SUCCESS)).alias("_ok"))
            .select("hash", F.when(F.col("_ok"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"),
                    "batch_no", F.localtimestamp().alias("written_at")))

