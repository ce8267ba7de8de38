"""The life of a request: the order of its steps, and how long requests stay open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redacta.config import FAILURE, IN_PROGRESS, SUCCESS
from redacta.queries.common import deliveries, parsed_deliveries, requests
from redacta.queries.oracle import PARSED_DELIVERIES_CTE
from redacta.sources.tables import load

#: What happens to a delivery, in the prescribed order.
STEPS = ("sent", "received", "in_progress", "finished", "acknowledged")


def _finished() -> Column:
    return F.col("status").isin(SUCCESS, FAILURE)


def request_life_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The steps of each delivery in the order in which they happened, and the first that broke the prescribed order.

    A step breaks it that is missing although a later one happened, or that happened after a later one.
    A delivery without a request id has no ledger steps and needs none.
    """
    written = load(spark, folder, "status_log").groupBy("hash", "batch_no").agg(
        F.min(F.when(F.col("status") == IN_PROGRESS, F.col("written_at"))).alias("in_progress"),
        F.min(F.when(_finished(), F.col("written_at"))).alias("finished")).withColumnRenamed("hash", "Hash")
    acked = load(spark, folder, "request_acks").groupBy("receipt_handle").agg(F.min("acked_at").alias("acknowledged"))
    known = (parsed_deliveries(spark, folder).withColumnsRenamed({"sent_at": "sent", "received_at": "received"})
             .join(written, ["Hash", "batch_no"], "left").join(acked, "receipt_handle", "left"))
    steps = F.array(*[F.struct(F.col(s).alias("at"), F.lit(i).alias("place"), F.lit(s).alias("step"),
                               (F.col("Hash").isNotNull() if s in ("in_progress", "finished") else F.lit(True)).alias("expected")) for i, s in enumerate(STEPS)])
    happened = F.array_sort(F.filter("steps", lambda s: s["at"].isNotNull()))

    def broken(s: Column) -> Column:
        return s["expected"] & F.exists("steps", lambda later: (later["place"] > s["place"]) & later["at"].isNotNull() & (
            s["at"].isNull() | (later["at"] < s["at"])))

    return known.select("receipt_handle", "batch_no", steps.alias("steps")).select(
        "receipt_handle", "batch_no", F.transform(happened, lambda s: s["step"]).alias("path"), F.get(F.filter("steps", broken), F.lit(0))["step"].alias("broken_at"))


REQUEST_LIFE_PATHS_SQL = f"""
WITH {PARSED_DELIVERIES_CTE},
written AS (SELECT hash, batch_no, min(written_at) FILTER (status = 'EM PROCESSO') AS ip, min(written_at) FILTER (status IN ('SUCESSO', 'FALHA')) AS fin
            FROM status_log GROUP BY ALL),
acked AS (SELECT receipt_handle, min(acked_at) AS ack FROM request_acks GROUP BY ALL),
known AS (SELECT d.receipt_handle, d.batch_no, d.Hash, d.sent_at AS t0, d.received_at AS t1, w.ip AS t2, w.fin AS t3, a.ack AS t4
          FROM deliveries d LEFT JOIN written w ON w.hash = d.Hash AND w.batch_no = d.batch_no LEFT JOIN acked a ON a.receipt_handle = d.receipt_handle),
long AS (SELECT receipt_handle, unnest([{{'t': t0, 'i': 0, 's': 'sent'}}, {{'t': t1, 'i': 1, 's': 'received'}}, {{'t': t2, 'i': 2, 's': 'in_progress'}},
                                        {{'t': t3, 'i': 3, 's': 'finished'}}, {{'t': t4, 'i': 4, 's': 'acknowledged'}}], recursive := true) FROM known),
paths AS (SELECT receipt_handle, list(s ORDER BY t, i) AS path FROM long WHERE t IS NOT NULL GROUP BY ALL)
SELECT k.receipt_handle, k.batch_no, p.path,
       CASE WHEN t0 > least(t1, t2, t3, t4) THEN 'sent' WHEN t1 > least(t2, t3, t4) THEN 'received'
            WHEN k.Hash IS NOT NULL AND (t2 > least(t3, t4) OR t2 IS NULL AND least(t3, t4) IS NOT NULL) THEN 'in_progress'
            WHEN k.Hash IS NOT NULL AND (t3 > t4 OR t3 IS NULL AND t4 IS NOT NULL) THEN 'finished' END AS broken_at
FROM known k JOIN paths p USING (receipt_handle)
"""


def open_request_survival(spark: SparkSession, folder: str) -> DataFrame:
    """The share of requests still open after each number of days at which one closed (Kaplan-Meier).

    Requests without a final status count as open for as long as they were observed.
    """
    opened = requests(spark, folder).filter(F.col("Hash").isNotNull()).groupBy(F.col("Hash").alias("hash")).agg(F.min("sent_at").alias("opened"))
    closed = load(spark, folder, "status_log").filter(_finished()).groupBy("hash").agg(F.min("written_at").alias("closed"))
    observed = F.lit(deliveries(spark, folder).agg(F.max("received_at")).first()[0]).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", F.col("opened"), F.coalesce("closed", observed))
    ages = opened.join(closed, "hash", "left").select(
        F.greatest(F.lit(0), F.floor(seconds / 86400)).cast("bigint").alias("day"), F.col("closed").isNotNull().alias("closed"))
    per_day = ages.groupBy("day").agg(F.count("*").alias("all"), F.count_if("closed").alias("closed"))
    # One row for each day from here on.
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    left = per_day.select("day", F.sum("all").over(later).alias("at_risk"), "closed").filter("closed > 0")
    shares = F.collect_list(1 - F.col("closed") / F.col("at_risk")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return left.select("day", "at_risk", "closed", F.aggregate(shares, F.lit(1.0), lambda a, b: a * b).alias("open_share"))


OPEN_REQUEST_SURVIVAL_SQL = f"""
WITH {PARSED_DELIVERIES_CTE},
opened AS (SELECT Hash AS hash, min(sent_at) AS t FROM valid_requests WHERE Hash IS NOT NULL GROUP BY ALL),
closed AS (SELECT hash, min(written_at) AS c FROM status_log WHERE status IN ('SUCESSO', 'FALHA') GROUP BY ALL),
ages AS (SELECT greatest(0, floor(epoch(coalesce(c, (SELECT max(received_at) FROM request_messages)) - t) / 86400))::BIGINT AS day, c IS NOT NULL AS shut
         FROM opened LEFT JOIN closed USING (hash)),
days AS (SELECT d.day, (SELECT count(*) FROM ages a WHERE a.day >= d.day) AS at_risk, count(*) FILTER (shut) AS closed FROM ages d GROUP BY d.day)
SELECT day, at_risk, closed, (SELECT product(1 - e.closed / e.at_risk) FROM days e WHERE e.day <= d.day) AS open_share FROM days d WHERE closed > 0
"""
