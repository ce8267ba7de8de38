"""The queue drain as a command for ``spark-submit``; ``--help`` lists its arguments."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from redacta.plans.drain import DrainLayout, drain_queue
from redacta.streaming.drain import DELIVERY_SCHEMA


def main(arguments: Sequence[str] | None = None) -> None:
    """Erase the subjects of all deliveries not acknowledged yet, and record every request's status.

    Run it again with the same paths for what has arrived since, or to finish a run that broke off.  An error
    ends the command with exit code 1 before any further batch.
    """
    parser = argparse.ArgumentParser(description="Empty a queue of erasure requests.")
    parser.add_argument("--queue", required=True, help="Parquet folder or file of deliveries")
    parser.add_argument("--acks", required=True, help="table of acknowledged receipt handles, which grows")
    parser.add_argument("--table", required=True, help="client table, rewritten in place")
    parser.add_argument("--ledger", required=True, help="table of request statuses, updated in place")
    parser.add_argument("--report", required=True, help="folder for one report a batch; its folder _work keeps the account and quarantined bodies")
    parser.add_argument("--partition-by", help="the table's partition column, if this library did not store the table")
    parser.add_argument("--master", help="Spark master; by default the one that spark-submit sets")
    given = parser.parse_args(arguments)
    builder = SparkSession.builder.appName("drain erasure requests")
    spark = (builder.master(given.master) if given.master else builder).getOrCreate()
    report = given.report.rstrip("/")
    layout = DrainLayout(given.table, given.ledger, given.acks, report, f"{report}/_work", given.partition_by)
    for row in drain_queue(spark, spark.read.schema(DELIVERY_SCHEMA).parquet(given.queue), layout).orderBy("batch_no").collect():
        print(*(f"{name}={value}" for name, value in row.asDict().items()))


if __name__ == "__main__":
    main()
