"""A list of erased subjects that names nobody, and the rows that bring them back.

The list holds a keyed digest for each identifier.  Whoever reads it can neither see nor guess
identifiers without the key, which is never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.config import DEFAULT_CONFIG, ErasureConfig
from redacta.functions.identifiers import keyed_digest


def suppression_list(requests: DataFrame, key: str, since: str = "received_at", config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """``digest, suppressed_since`` of every subject that asked for erasure; repeated requests keep the first time."""
    named = requests.filter(F.col(config.subject).isNotNull() & (F.col(config.subject) != config.sentinel))
    return named.groupBy(config.subject).agg(F.min(since).alias("suppressed_since")).select(
        keyed_digest(F.col(config.subject), key).alias("digest"), "suppressed_since")


def brought_back(rows: DataFrame, suppressed: DataFrame, key: str, at: str, config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows that carry a suppressed subject's identifier since a time after its request, without the identifier."""
    known = rows.filter(F.col(config.subject).isNotNull()).withColumn("digest", keyed_digest(F.col(config.subject), key)).drop(config.subject)
    return known.join(suppressed, "digest").filter(F.col(at) > F.col("suppressed_since")).drop("digest")
