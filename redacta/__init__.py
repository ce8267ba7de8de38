"""redacta: erase personal data from large tables on request, with Spark.

The library finds the records named by erasure requests, masks their
identifying columns, writes them back by record key, reads the stored table
back to prove the change, and keeps a keyed ledger of request statuses. Around
that job it offers the queue, change-feed, audit and streaming work a data team
needs to run erasure continuously.

Layout:

* ``functions``  column expressions (masking, status rules, request parsing,
  identifier normal forms);
* ``sources``    readers and writers of tables, request files and reports;
* ``operators``  DataFrame-to-DataFrame building blocks (matching, upsert,
  ledger, change feed, linkage, sketches);
* ``plans``      multi-step jobs made of operators (the erasure job, the queue
  drain, the change merge, the purge);
* ``streaming``  Structured Streaming forms of the jobs;
* ``queries``    named entry points taking ``(spark, folder)`` where ``folder``
  holds one Parquet file per table.
"""

from redacta.config import ErasureConfig, DEFAULT_CONFIG

__all__ = ["ErasureConfig", "DEFAULT_CONFIG"]
