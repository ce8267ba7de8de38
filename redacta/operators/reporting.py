"""Erasure reports: verified pairs plus the requests nothing matched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.config import DEFAULT_CONFIG, ErasureConfig
from redacta.functions.masking import erasure_status, normalize_status
from redacta.operators.matching import unmatched_requests


def classify_erasure(rows: DataFrame, config: ErasureConfig = DEFAULT_CONFIG,
                     extra=()) -> DataFrame:
    """``(Hash, Status)`` per stored row: success when every verified column is erased."""
    ok = None
    for c in config.verify_columns:
        cond = F.col(c).isNull() | (F.col(c) == F.lit(config.sentinel))
        ok = cond if ok is None else ok & cond
    status = F.when(ok, F.lit(config.success)).otherwise(F.lit(config.failure))
    return rows.select(config.request_id, *extra, status.alias("Status"))


def fail_unmatched(unmatched: DataFrame, config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unmatched requests labelled as failures."""
    return unmatched.withColumn("Status", F.lit(config.failure))


def status_report(verified: DataFrame, failed: DataFrame, config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """``UNION ALL`` of verified and failed rows, no deduplication."""
    rid = config.request_id
    out = verified.select(rid, "Status").unionByName(failed.select(rid, "Status"))
    return out.withColumn("Status", normalize_status(F.col("Status"), config.sentinel, config.failure))


def build_report(verified: DataFrame, requests: DataFrame, config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole report: verified rows, then one failure per request whose id no pair carries."""
    failed = fail_unmatched(unmatched_requests(requests, verified, config), config)
    return status_report(verified, failed, config)


def report_per_request(report: DataFrame, config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One status per non-null request id: success only when all its rows succeeded."""
    rid = config.request_id
    return (report.filter(F.col(rid).isNotNull())
            .groupBy(rid)
            .agg(F.bool_and(F.col("Status") == F.lit(config.success)).alias("_ok"))
            .select(rid, F.when(F.col("_ok"), F.lit(config.success))
                    .otherwise(F.lit(config.failure)).alias("Status")))


def verify_pairs(stored: DataFrame, keys: DataFrame, config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(Hash, token_id, Status)`` for each match key, checked against stored rows."""
    joined = stored.select(config.key, *config.verify_columns).join(keys, config.key, "inner")
    return classify_erasure(joined, config, extra=(config.key,))


__all__ = ["classify_erasure", "fail_unmatched", "status_report", "build_report",
           "report_per_request", "verify_pairs", "erasure_status"]
