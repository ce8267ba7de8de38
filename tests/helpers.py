"""Comparison helpers: Spark results against DuckDB statements over the same tables."""

from __future__ import annotations

import decimal
import os

import duckdb

TABLES = ("pii_records", "pii_changes", "request_messages", "request_acks", "status_log", "pii_history")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df.collect())
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want


def files_with(spark, folder: str, values: list[str], skip: str | None = None) -> list[str]:
    """Files under ``folder`` that hold one of the values: in a text column if Parquet, else anywhere in the text."""
    found = []
    for top, _, names in os.walk(folder.removeprefix("file:")):
        for name in names:
            path = os.path.join(top, name)
            if name.endswith(".crc") or skip and path.startswith(skip.removeprefix("file:")):
                continue
            if name.endswith(".parquet"):
                held = duckdb.sql(f"SELECT * FROM read_parquet('{path}', hive_partitioning = false)").fetchall()
                cells = {str(c) for row in held for c in row if c is not None}
                hit = any(v in cells for v in values) or any(v in c for c in cells for v in values if len(c) < 2000 and '"' in c)
            else:
                with open(path, encoding="utf-8", errors="replace") as file:
                    text = file.read()
                hit = any(v in text for v in values)
            if hit:
                found.append(path)
    return found
