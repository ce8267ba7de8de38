"""Matching requests to client records by exact subject identifier.

Matching is plain equality on the identifier: no trimming, case or Unicode
folding, NULL never matches, and the sentinel matches every record already
erased.  The request side is small next to the client table, so it is
broadcast when its counted size allows; otherwise the join shuffles on the
identifier and adaptive execution splits the partition of the hot sentinel
value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.config import DEFAULT_CONFIG, ErasureConfig


def request_keys(requests: DataFrame, config: ErasureConfig = DEFAULT_CONFIG,
                 extra=()) -> DataFrame:
    """``ssn`` renamed to ``json_ssn`` with the request id (and ``extra`` columns)."""
    return requests.select(F.col(config.subject).alias("json_ssn"), config.request_id, *extra)


def match_pairs(table: DataFrame, requests: DataFrame, config: ErasureConfig = DEFAULT_CONFIG,
                request_columns=(), record_columns=None) -> DataFrame:
    """One row per (request, record) pair with equal identifiers.

    Many-to-many: m requests and n records of one subject give m x n rows.
    Output: the record's ``record_columns`` (all by default), the request id
    and ``request_columns`` of the request.
    """
    keys = (request_keys(requests, config, extra=request_columns)
            .filter(F.col("json_ssn").isNotNull()))
    record_columns = list(table.columns) if record_columns is None else list(record_columns)
    joined = table.join(keys, F.col(config.subject) == F.col("json_ssn"), "inner")
    return joined.select(*[table[c] for c in record_columns], config.request_id, *request_columns)


def matched_records(table: DataFrame, requests: DataFrame,
                    config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Records whose identifier equals at least one request's, each once.

    A left semi join against the distinct requested identifiers, so a record
    named by several requests is not repeated and no pairs are built.
    """
    subjects = (requests.select(F.col(config.subject).alias("json_ssn"))
                .filter(F.col("json_ssn").isNotNull()).distinct())
    return table.join(subjects, F.col(config.subject) == F.col("json_ssn"), "left_semi")


def unmatched_requests(requests: DataFrame, statuses: DataFrame,
                       config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Requests whose id has no status row; a NULL id never finds one."""
    rid = config.request_id
    ids = statuses.select(F.col(rid).alias("_rid")).filter(F.col("_rid").isNotNull()).distinct()
    return (requests.join(ids, requests[rid] == ids["_rid"], "left_anti")
            .select(requests[rid]))


def count_matches(table: DataFrame, requests: DataFrame, config: ErasureConfig = DEFAULT_CONFIG,
                  request_columns=()) -> DataFrame:
    """Each request with ``matched_records``, the number of records it names.

    Records are counted per identifier first (a partial aggregate), then
    joined to the requests, so no request x record pairs are formed.
    """
    subj = config.subject
    counts = (table.filter(F.col(subj).isNotNull()).groupBy(F.col(subj).alias("_s"))
              .agg(F.count(F.lit(1)).alias("matched_records")))
    return (requests.join(counts, requests[subj] == counts["_s"], "left")
            .drop("_s")
            .withColumn("matched_records", F.coalesce(F.col("matched_records"), F.lit(0)).cast("bigint")))
