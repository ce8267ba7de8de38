"""Change-feed operators: precombine, merge into the client table, feed audits.

A change row carries the full image of a record after the change, its
``change_seq`` (unique per change; repeated only by exact duplicate
deliveries) and ``changed_at``.  Per record the winning change has the
greatest ``changed_at``, ties broken by the greater ``change_seq``; it replaces
the stored row even when older than the stored ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.operators.upsert import latest_per_key, upsert

CHANGE_ORDER = ("changed_at", "change_seq")


def winning_changes(changes: DataFrame, key: str = "token_id") -> DataFrame:
    """One change per record key: greatest ``changed_at``, then ``change_seq``."""
    return latest_per_key(changes, [key], list(CHANGE_ORDER))


def as_table_rows(changes: DataFrame, table_columns) -> DataFrame:
    """Change rows shaped as table rows: ``updated_at`` is the change time."""
    cols = [F.col("changed_at").alias("updated_at") if c == "updated_at" else F.col(c)
            for c in table_columns if c in changes.columns or c == "updated_at"]
    return changes.select(*cols)


def merge_changes(base: DataFrame, changes: DataFrame, key: str = "token_id") -> DataFrame:
    """The table after applying each record's winning change (no write)."""
    winners = as_table_rows(winning_changes(changes, key), base.columns)
    return upsert(base, winners, [key])


def tie_groups(changes: DataFrame, key: str = "token_id") -> DataFrame:
    """Per record: its latest change time, how many changes share it, and the winner.

    Two grouped aggregations (per key and time, then per key), each reduced
    map-side, instead of joining the feed with its own maxima.
    """
    per_time = (changes.groupBy(key, "changed_at")
                .agg(F.countDistinct("change_seq").alias("tied"), F.max("change_seq").alias("winner_seq")))
    return (per_time.groupBy(key).agg(F.max(F.struct("changed_at", "tied", "winner_seq")).alias("_t"))
            .select(key, F.col("_t.changed_at").alias("latest"), F.col("_t.tied").alias("tied"),
                    F.col("_t.winner_seq").alias("winner_seq")))
