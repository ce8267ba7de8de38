"""Approximate queries over the queue, the ledger and the client table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from redacta.queries.common import records, requests
from redacta.queries.ledger import request_turnaround


def approx_distinct_subjects_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct subjects named by valid requests."""
    return approx_distinct(requests(spark, folder), "ssn", alias="distinct_subjects")


def approx_turnaround_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of request turnaround, in seconds."""
    return approx_quantiles(request_turnaround(spark, folder), "turnaround_seconds", (0.5, 0.9, 0.99))


def frequent_identifier_values(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Identifier values held by more than ``share`` of client records."""
    return heavy_hitters(records(spark, folder).select("ssn"), "ssn", share)
