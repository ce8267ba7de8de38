"""Change-feed queries: precombine, audits, and merges into the client table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redacta import workspace
from redacta.sources.reports import REPORT_FILE
from redacta.config import DEFAULT_CONFIG
from redacta.operators.gaps import missing_ranges
from redacta.operators.changes import as_table_rows, merge_changes, tie_groups, winning_changes
from redacta.operators.upsert import write_back
from redacta.plans.erasure import erase_deliveries
from redacta.queries.common import client_view, deliveries, establish_client_table, records
from redacta.queries.oracle import PARSED_DELIVERIES_CTE, masked_projection
from redacta.sources.tables import load

CLIENT_COLS_SQL = ("token_id, ssn, rg, name, fancy_name, contact_name, gender, birthday, "
                   "inscricao_municipal, address, number, complement, zip_code, ibge_code")

# The winning change per record, in SQL.
WINNERS_CTE = """
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY token_id ORDER BY changed_at DESC, change_seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM pii_changes)) WHERE rn = 1
)
"""


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "pii_changes")


def latest_change_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """One change per record key, the latest."""
    return winning_changes(changes(spark, folder))


LATEST_CHANGE_PER_RECORD_SQL = f"WITH {WINNERS_CTE} SELECT * FROM winners"


def duplicate_change_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Changes delivered more than once, with their number of copies."""
    return (changes(spark, folder).groupBy("change_seq")
            .agg(F.min("token_id").alias("token_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


DUPLICATE_CHANGE_DELIVERIES_SQL = """
SELECT change_seq, min(token_id) AS token_id, count(*) AS copies FROM pii_changes
GROUP BY change_seq HAVING count(*) > 1
"""


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes older than the stored row they target."""
    c = changes(spark, folder).select("change_seq", "token_id", "changed_at").distinct()
    r = records(spark, folder).select("token_id", "updated_at")
    return (c.join(r, "token_id").filter(F.col("changed_at") < F.col("updated_at"))
            .select("change_seq", "token_id", "changed_at", "updated_at"))


LATE_CHANGES_SQL = """
SELECT DISTINCT c.change_seq, c.token_id, c.changed_at, r.updated_at
FROM pii_changes c JOIN pii_records r ON r.token_id = c.token_id WHERE c.changed_at < r.updated_at
"""


def change_timestamp_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose latest change time is shared by several changes."""
    return tie_groups(changes(spark, folder)).filter(F.col("tied") >= 2)


CHANGE_TIMESTAMP_TIES_SQL = """
WITH l AS (SELECT token_id, max(changed_at) AS latest FROM pii_changes GROUP BY token_id)
SELECT l.token_id, l.latest, count(DISTINCT c.change_seq) AS tied, max(c.change_seq) AS winner_seq
FROM l JOIN pii_changes c ON c.token_id = l.token_id AND c.changed_at = l.latest
GROUP BY l.token_id, l.latest HAVING count(DISTINCT c.change_seq) >= 2
"""


def new_records_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys the feed inserts, absent from the client table."""
    return (changes(spark, folder).join(records(spark, folder).select("token_id"), "token_id", "left_anti")
            .groupBy("token_id")
            .agg(F.countDistinct("change_seq").alias("changes"), F.min("changed_at").alias("first_changed_at")))


NEW_RECORDS_FROM_CHANGES_SQL = """
SELECT token_id, count(DISTINCT change_seq) AS changes, min(changed_at) AS first_changed_at
FROM pii_changes c WHERE NOT EXISTS (SELECT 1 FROM pii_records r WHERE r.token_id = c.token_id)
GROUP BY token_id
"""


def resurrected_erased_records(spark: SparkSession, folder: str) -> DataFrame:
    """Erased records whose winning change brings identifying data back."""
    erased = records(spark, folder).filter(F.col("ssn") == DEFAULT_CONFIG.sentinel).select("token_id")
    win = winning_changes(changes(spark, folder).join(erased, "token_id", "left_semi"))
    return (win.filter(F.col("ssn").isNotNull() & (F.col("ssn") != DEFAULT_CONFIG.sentinel))
            .select("token_id", "change_seq", "changed_at", "ssn"))


RESURRECTED_ERASED_RECORDS_SQL = f"""
WITH {WINNERS_CTE}
SELECT w.token_id, w.change_seq, w.changed_at, w.ssn FROM winners w
JOIN pii_records r ON r.token_id = w.token_id
WHERE r.ssn = 'null' AND w.ssn IS NOT NULL AND w.ssn <> 'null'
"""


def change_volume_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct changes and records per source system."""
    return (changes(spark, folder).groupBy("source", F.to_date("changed_at").alias("day"))
            .agg(F.countDistinct("change_seq").alias("changes"), F.countDistinct("token_id").alias("records")))


CHANGE_VOLUME_BY_SOURCE_SQL = """
SELECT source, CAST(changed_at AS DATE) AS day, count(DISTINCT change_seq) AS changes,
       count(DISTINCT token_id) AS records
FROM pii_changes GROUP BY 1, 2
"""


def record_change_frequency(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The records changed most often: a top-k report of the merge's hot keys."""
    counts = changes(spark, folder).groupBy("token_id").agg(F.countDistinct("change_seq").alias("changes"))
    best = counts.orderBy(F.desc("changes"), F.asc("token_id")).limit(top)
    order = Window.orderBy(F.desc("changes"), F.asc("token_id"))
    return best.select(F.row_number().over(order).alias("rank"), "token_id", "changes")


RECORD_CHANGE_FREQUENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, token_id) AS INTEGER) AS rank, token_id, changes FROM (
  SELECT token_id, count(DISTINCT change_seq) AS changes FROM pii_changes GROUP BY token_id
  ORDER BY changes DESC, token_id LIMIT 20)
"""


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The client table with each record's winning change upserted (no write)."""
    base = records(spark, folder)
    return merge_changes(base, changes(spark, folder))


APPLY_RECORD_CHANGES_SQL = f"""
WITH {WINNERS_CTE}
SELECT {CLIENT_COLS_SQL}, changed_at AS updated_at FROM winners
UNION ALL
SELECT * FROM pii_records r WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.token_id = r.token_id)
"""

UPSERT_BY_KEY_SQL = APPLY_RECORD_CHANGES_SQL


def _merged_table(spark: SparkSession, folder: str, run: str) -> str:
    table = establish_client_table(spark, folder, f"{run}/clients")
    base_cols = records(spark, folder).columns
    updates = as_table_rows(winning_changes(changes(spark, folder)), base_cols)
    write_back(spark, table, updates, ["token_id"], f"{run}/merge")
    return table


def apply_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the change feed into a stored client table, latest change winning."""
    run = workspace.new_run_dir(spark, "apply-changes")
    return client_view(spark.read.parquet(_merged_table(spark, folder, run)))


def erase_after_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed, then erase every requested subject again."""
    run = workspace.new_run_dir(spark, "merge-erase")
    table = _merged_table(spark, folder, run)
    erase_deliveries(spark, deliveries(spark, folder), table, f"{run}/report/{REPORT_FILE}", f"{run}/erase")
    return client_view(spark.read.parquet(table))


ERASE_AFTER_CHANGE_MERGE_SQL = f"""
WITH {PARSED_DELIVERIES_CTE}, {WINNERS_CTE},
merged AS (
  SELECT {CLIENT_COLS_SQL}, changed_at AS updated_at FROM winners
  UNION ALL
  SELECT * FROM pii_records r WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.token_id = r.token_id))
SELECT {masked_projection("EXISTS (SELECT 1 FROM valid_requests v WHERE v.ssn = p.ssn)")} FROM merged p
"""

STREAM_APPLY_CHANGES_SQL = APPLY_RECORD_CHANGES_SQL

STREAM_CHANGES_WITH_ERASURE_SQL = ERASE_AFTER_CHANGE_MERGE_SQL


def missing_change_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of change ids that the feed never delivered, so changes that the client table lacks."""
    return missing_ranges(changes(spark, folder), "change_seq")


MISSING_CHANGE_NUMBERS_SQL = """
WITH pairs AS (SELECT lag(change_seq) OVER (ORDER BY change_seq) AS before, change_seq AS after FROM (SELECT DISTINCT change_seq FROM pii_changes))
SELECT before + 1 AS first_missing, after - 1 AS last_missing, after - before - 1 AS missing FROM pairs WHERE after - before > 1
"""
