"""Named entry points over a folder of tables, one ``<name>.parquet`` per table.

Each function takes ``(spark, folder)`` and returns a DataFrame.  Jobs that
write (erasure, upserts, ledgers, streams) work on copies under a fresh run
folder in the shared work area, since the source folder is treated as
read-only input.
"""
