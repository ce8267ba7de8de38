"""Erasure requests: parsing queued deliveries, quarantine and staging.

A delivery is one queue message: ``receipt_handle``, ``message_id``,
``batch_no``, timestamps and the JSON ``body``.  ``parse_deliveries`` keeps
every delivery and adds ``valid``, ``ssn`` and ``Hash``; request files staged
for the erasure job hold bodies one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta import workspace
from redacta.config import SENTINEL
from redacta.functions.identifiers import IDENTIFIER_WORD
from redacta.functions.requests import is_json_object, parse_body


def parse_deliveries(messages: DataFrame, body: str = "body") -> DataFrame:
    """Every delivery with ``valid``, ``ssn`` and ``Hash`` parsed from its body.

    ``ssn`` and ``Hash`` are NULL when the body is not a JSON object.  The
    row count equals the input's.
    """
    parsed = parse_body(F.col(body))
    valid = is_json_object(parsed, F.col(body))
    return (messages
            .withColumn("_parsed", parsed)
            .withColumn("valid", valid)
            .withColumn("ssn", F.when(F.col("valid"), F.col("_parsed.ssn")))
            .withColumn("Hash", F.when(F.col("valid"), F.col("_parsed.Hash")))
            .drop("_parsed"))


def valid_requests(messages: DataFrame, body: str = "body") -> DataFrame:
    """Deliveries whose body is a JSON object, with ``ssn`` and ``Hash``."""
    return parse_deliveries(messages, body).filter(F.col("valid")).drop("valid")


def malformed_deliveries(messages: DataFrame, body: str = "body") -> DataFrame:
    """Deliveries whose body is not a JSON object, columns unchanged."""
    parsed = parse_body(F.col(body))
    return messages.filter(~is_json_object(parsed, F.col(body)))


def quarantine(messages: DataFrame, path: str,
               columns=("receipt_handle", "message_id", "batch_no", "received_at", "body")) -> DataFrame:
    """Write malformed deliveries to their own folder and return them as stored."""
    cols = [c for c in columns if c in messages.columns]
    malformed_deliveries(messages).select(*cols).write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.parquet(path)


def redact_quarantine(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """Replace identifiers in the bodies of a stored quarantine, and return it as stored.

    Each word of up to eleven digits becomes the sentinel; ``replaced`` counts them over all runs.  The
    redacted rows are staged first, so a rerun with the same ``work_dir`` loses no delivery.
    """
    staged = f"{work_dir}/redacted"
    if not workspace.is_complete(spark, staged):
        rows = spark.read.parquet(path)
        before = F.col("replaced") if "replaced" in rows.columns else F.lit(0)
        (rows.withColumn("replaced", (before + F.regexp_count("body", F.lit(IDENTIFIER_WORD))).cast("bigint"))
         .withColumn("body", F.regexp_replace("body", IDENTIFIER_WORD, SENTINEL)).write.mode("overwrite").parquet(staged))
    spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    workspace.delete_own(spark, staged)
    return spark.read.parquet(path)


def one_line(body: str = "body") -> Column:
    """The body without line breaks, which valid JSON has between tokens only."""
    return F.translate(F.col(body), "\r\n", "  ")


def stage_requests(messages: DataFrame, path: str, body: str = "body") -> None:
    """Write bodies one per line, replacing an earlier copy."""
    messages.select(one_line(body).alias("value")).write.mode("overwrite").text(path)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Bodies of a staged request folder, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "body")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requests of a staged folder, parsed with a fixed string schema.

    Returns ``valid``, ``ssn``, ``Hash`` and the ``body``; an empty folder
    gives an empty frame.
    """
    return parse_deliveries(read_staged(spark, path))
