"""Shared steps of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redacta.config import CLIENT_COLUMNS, DEFAULT_CONFIG, ErasureConfig
from redacta.sources.requests import parse_deliveries, valid_requests
from redacta import workspace
from redacta.sources.tables import buckets_for_bytes, load, write_bucketed


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "request_messages")


def parsed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return parse_deliveries(deliveries(spark, folder))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests of all deliveries."""
    return valid_requests(deliveries(spark, folder))


def records(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "pii_records")


def buckets_of(spark: SparkSession, folder: str, name: str, config: ErasureConfig = DEFAULT_CONFIG) -> int:
    """Bucket count for a keyed copy of table ``name``, from its stored size."""
    return buckets_for_bytes(workspace.size_of(spark, f"{folder.rstrip('/')}/{name}.parquet"), config)


def establish_client_table(spark: SparkSession, folder: str, path: str,
                           config: ErasureConfig = DEFAULT_CONFIG) -> str:
    """Store the client table of ``folder`` at ``path`` in the bucketed layout."""
    write_bucketed(records(spark, folder), path, config, buckets=buckets_of(spark, folder, "pii_records", config))
    return path


def client_view(df: DataFrame, config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """A stored client table in its column order, without storage columns."""
    df = df.drop(config.bucket_column)
    known = [c for c in CLIENT_COLUMNS if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])
