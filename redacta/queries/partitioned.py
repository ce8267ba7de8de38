"""Jobs on client tables that another tool stored, partitioned by municipality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta import submit, submit_drain, workspace
from redacta.config import DEFAULT_CONFIG
from redacta.operators.changes import as_table_rows, winning_changes
from redacta.operators.upsert import merge_moving
from redacta.plans.drain import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA
from redacta.queries.changes import WINNERS_CTE, changes
from redacta.queries.common import deliveries, records
from redacta.queries.drain import drain_layout, establish_queue_tables
from redacta.queries.oracle import DRAIN_PAIRS_CTE, PARSED_DELIVERIES_CTE
from redacta.sources.requests import stage_requests
from redacta.sources.tables import read_partitioned

PARTITION = "ibge_code"
MOVES = ("records_before", "records_after", "inserted", "replaced", "moved_in", "moved_out")


def establish_partitioned_table(spark: SparkSession, folder: str, path: str) -> str:
    """Store the client table of ``folder`` at ``path`` with its own columns only, partitioned by municipality."""
    records(spark, folder).hint("rebalance", F.col(PARTITION)).write.partitionBy(PARTITION).parquet(path)
    return path


def _counted(df: DataFrame, place: str, **counts: Column) -> DataFrame:
    """Per partition value ``place``, how many rows meet each condition; the other counts are 0."""
    return df.groupBy(F.col(place).cast("int").alias(PARTITION)).agg(
        *[F.count_if(counts[c]).alias(c) if c in counts else F.lit(0).cast("bigint").alias(c) for c in MOVES])


def merge_into_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed in place into a table partitioned by municipality; what each partition gained and lost."""
    run = workspace.new_run_dir(spark, "merge-partitioned")
    table = establish_partitioned_table(spark, folder, f"{run}/clients")
    every = F.lit(True)
    _counted(read_partitioned(spark, table), PARTITION, records_before=every).write.parquet(f"{run}/before")
    updates = as_table_rows(winning_changes(changes(spark, folder)), records(spark, folder).columns)
    moves = merge_moving(spark, table, updates, "token_id", PARTITION, f"{run}/merge")
    stayed = F.col("old_place").eqNullSafe(F.col("new_place"))
    parts = [
        spark.read.parquet(f"{run}/before"),
        _counted(read_partitioned(spark, table), PARTITION, records_after=every),
        _counted(moves, "new_place", inserted=~F.col("known"), replaced=F.col("known") & stayed, moved_in=F.col("known") & ~stayed),
        _counted(moves, "old_place", moved_out=F.col("known") & ~stayed),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return both.groupBy(PARTITION).agg(*[F.sum(c).alias(c) for c in MOVES]).filter("records_before + records_after > 0")


MERGE_INTO_PARTITIONED_TABLE_SQL = f"""
WITH {WINNERS_CTE},
moves AS (SELECT w.ibge_code AS new_place, r.ibge_code AS old_place, r.token_id IS NOT NULL AS known
          FROM winners w LEFT JOIN pii_records r ON r.token_id = w.token_id),
merged AS (SELECT ibge_code FROM winners UNION ALL
           SELECT ibge_code FROM pii_records r WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.token_id = r.token_id)),
facts AS (
  SELECT ibge_code, 1 AS b, 0 AS a, 0 AS i, 0 AS r, 0 AS mi, 0 AS mo FROM pii_records
  UNION ALL SELECT ibge_code, 0, 1, 0, 0, 0, 0 FROM merged
  UNION ALL SELECT new_place, 0, 0, CAST(NOT known AS INT), CAST(known AND old_place IS NOT DISTINCT FROM new_place AS INT),
                   CAST(known AND old_place IS DISTINCT FROM new_place AS INT), 0 FROM moves
  UNION ALL SELECT old_place, 0, 0, 0, 0, 0, 1 FROM moves WHERE known AND old_place IS DISTINCT FROM new_place)
SELECT ibge_code, sum(b)::BIGINT AS records_before, sum(a)::BIGINT AS records_after, sum(i)::BIGINT AS inserted,
       sum(r)::BIGINT AS replaced, sum(mi)::BIGINT AS moved_in, sum(mo)::BIGINT AS moved_out
FROM facts GROUP BY ibge_code HAVING sum(a) + sum(b) > 0
"""


def submit_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the erasure command on a table partitioned by municipality; records and erasures per partition as stored."""
    run = workspace.new_run_dir(spark, "submit")
    table = establish_partitioned_table(spark, folder, f"{run}/clients")
    stage_requests(deliveries(spark, folder), f"{run}/requests")
    submit.main(["--requests", f"{run}/requests", "--table", table, "--report", f"{run}/report", "--partition-by", PARTITION])
    workspace.delete_own(spark, f"{run}/requests")
    erased = F.col("ssn") == DEFAULT_CONFIG.sentinel
    before = records(spark, folder).filter(erased).select("token_id", F.lit(True).alias("before"))
    return (read_partitioned(spark, table).select("token_id", "ssn", PARTITION).join(before, "token_id", "left")
            .groupBy(F.col(PARTITION).cast("int").alias(PARTITION))
            .agg(F.count("*").alias("records"), F.count_if(erased).alias("erased"),
                 F.count_if(erased & F.col("before").isNull()).alias("newly_erased")))


SUBMIT_ERASURE_JOB_SQL = f"""
WITH {PARSED_DELIVERIES_CTE},
after AS (SELECT ibge_code, coalesce(ssn = 'null', false) AS before,
                 coalesce(ssn = 'null' OR ssn IN (SELECT ssn FROM valid_requests WHERE ssn IS NOT NULL), false) AS erased
          FROM pii_records)
SELECT ibge_code, count(*) AS records, count(*) FILTER (erased) AS erased, count(*) FILTER (erased AND NOT before) AS newly_erased
FROM after GROUP BY ibge_code
"""


def submit_drain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the drain command on a table partitioned by municipality; what it did per batch, as the run stored it."""
    run = workspace.new_run_dir(spark, "submit-drain")
    layout = drain_layout(run)
    establish_partitioned_table(spark, folder, layout.table)
    establish_queue_tables(spark, folder, layout)
    submit_drain.main(["--queue", f"{folder.rstrip('/')}/request_messages.parquet", "--acks", layout.acks, "--table", layout.table,
                       "--ledger", layout.ledger, "--report", layout.reports, "--partition-by", PARTITION])
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{layout.reports}/_work/drained_batches").select("batch_no", *ACCOUNT_COLUMNS)


SUBMIT_DRAIN_JOB_SQL = f"""
WITH {PARSED_DELIVERIES_CTE}, {DRAIN_PAIRS_CTE},
pending AS (SELECT * FROM deliveries d WHERE NOT EXISTS (SELECT 1 FROM request_acks a WHERE a.receipt_handle = d.receipt_handle)),
named AS (SELECT ssn, min(batch_no) AS batch_no FROM pend WHERE ssn IS NOT NULL AND ssn <> 'null' GROUP BY ssn),
erased AS (SELECT n.batch_no, count(*) AS n FROM pii_records p JOIN named n ON n.ssn = p.ssn GROUP BY n.batch_no),
final AS (SELECT p.batch_no, p.Hash, bool_or(q.Hash IS NOT NULL) AS ok
          FROM pend p LEFT JOIN (SELECT DISTINCT Hash, batch_no FROM pairs) q ON q.Hash = p.Hash AND q.batch_no = p.batch_no
          WHERE p.Hash IS NOT NULL GROUP BY p.batch_no, p.Hash),
outcome AS (SELECT batch_no, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed FROM final GROUP BY batch_no)
SELECT d.batch_no, count(*) AS deliveries, count(*) FILTER (NOT d.valid) AS malformed, coalesce(any_value(e.n), 0) AS records_erased,
       coalesce(any_value(o.succeeded), 0) AS succeeded, coalesce(any_value(o.failed), 0) AS failed
FROM pending d LEFT JOIN erased e ON e.batch_no = d.batch_no LEFT JOIN outcome o ON o.batch_no = d.batch_no
GROUP BY d.batch_no
"""
