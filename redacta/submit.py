"""The erasure job as a command for ``spark-submit``; ``--help`` lists its arguments."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from redacta.plans.erasure import forget_run, requests_name, run_erasure
from redacta.sources.reports import REPORT_FILE
from redacta.sources.requests import quarantine, read_staged


def main(arguments: Sequence[str] | None = None) -> None:
    """Erase the subjects of a request folder; requests that are not JSON objects go to ``quarantine`` in the work folder.

    Every run erases, whatever reports and finished runs it finds at its paths.  Only a run that broke off is
    resumed, by naming the same requests again.  An error ends the command with exit code 1.
    """
    parser = argparse.ArgumentParser(description="Erase the subjects named by a folder of requests from a client table.")
    parser.add_argument("--requests", required=True, help="folder or file with one JSON request a line")
    parser.add_argument("--table", required=True, help="client table, rewritten in place")
    parser.add_argument("--report", required=True, help=f"folder for the (Hash, Status) report, {REPORT_FILE}")
    parser.add_argument("--work", help="folder on shared storage for this run; by default one for these requests in the report folder")
    parser.add_argument("--partition-by", help="the table's partition column, if this library did not store the table")
    parser.add_argument("--dest", help="write the whole erased table here and leave the table as it is")
    parser.add_argument("--master", help="Spark master; by default the one that spark-submit sets")
    given = parser.parse_args(arguments)
    builder = SparkSession.builder.appName("erase subjects")
    spark = (builder.master(given.master) if given.master else builder).getOrCreate()
    bodies, report = read_staged(spark, given.requests), given.report.rstrip("/")
    work = given.work or f"{report}/_work/{requests_name(bodies)}"
    quarantine(bodies, f"{work}/quarantine")
    run_erasure(spark, given.requests, given.table, f"{report}/{REPORT_FILE}", work, dest=given.dest, partition_by=given.partition_by)
    forget_run(spark, work)


if __name__ == "__main__":
    main()
