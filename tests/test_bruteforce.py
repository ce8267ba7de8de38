"""Queries without a SQL statement, checked against plain-Python computations."""

from __future__ import annotations

import json
import os
import unicodedata

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from redacta.queries import changes, linkage
from redacta.queries.common import records, requests
from redacta.sources.tables import write_bucketed
from redacta.streaming.changes import change_stream, stream_changes, with_bookkeeping
from tests.helpers import assert_same, rows_of


def normal_subject(v):
    if v is None or v == "null":
        return None
    digits = "".join(ch for ch in unicodedata.normalize("NFKC", v) if "0" <= ch <= "9")
    return digits.rjust(11, "0") if 1 <= len(digits) <= 11 else None


def normal_card(v):
    if v is None or v == "null":
        return None
    cleaned = "".join(ch for ch in v.upper() if ch.isascii() and ch.isalnum())
    return cleaned or None


def components(recs):
    parent = {t: t for t, _, _ in recs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for t, s, rg in recs:
        for key in (("s", normal_subject(s)), ("r", normal_card(rg))):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(t)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = t
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    return {t: min(g) for g in groups.values() for t in g}


def test_linked_records_closure(spark, small):
    recs = [(r.token_id, r.ssn, r.rg) for r in records(spark, small).collect()]
    expected = components(recs)
    got = {r.token_id: r.component for r in linkage.linked_records_closure(spark, small).collect()}
    assert got == expected
    assert len(set(expected.values())) < len(expected)


def test_erasure_scope_with_links(spark, small):
    recs = [(r.token_id, r.ssn, r.rg) for r in records(spark, small).collect()]
    comp = components(recs)
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    expected = []
    for r in requests(spark, small).collect():
        if r.ssn is None or r.ssn == "null":
            continue
        direct = [t for t, s, _ in recs if s == r.ssn]
        linked = sum(size[c] for c in {comp[t] for t in direct})
        expected.append((r.receipt_handle, r.Hash, len(direct), linked))
    got = linkage.erasure_scope_with_links(spark, small).collect()
    assert rows_of(got) == rows_of(expected)


def test_change_stream_independent_of_split(spark, small, scratch):
    feed = f"{scratch}/feed"
    ordered = changes.changes(spark, small).withColumn(
        "_part", F.ntile(4).over(Window.orderBy(F.desc("changed_at"), F.desc("change_seq"))))
    for part in range(1, 5):
        (ordered.filter(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("append").parquet(feed))
    table = f"{scratch}/clients"
    write_bucketed(with_bookkeeping(records(spark, small)), table, buckets=3)
    query = stream_changes(change_stream(spark, feed, files_per_batch=1), table, f"{scratch}/work",
                           f"{scratch}/checkpoint")
    query.awaitTermination()
    assert query.exception() is None
    from redacta.queries.common import client_view
    result = client_view(spark.read.parquet(table).drop("applied_changed_at", "applied_change_seq"))
    assert_same(result, small, changes.APPLY_RECORD_CHANGES_SQL)
    query = stream_changes(change_stream(spark, feed, files_per_batch=1), table, f"{scratch}/work2",
                           f"{scratch}/checkpoint2")
    query.awaitTermination()
    again = client_view(spark.read.parquet(table).drop("applied_changed_at", "applied_change_seq"))
    assert_same(again, small, changes.APPLY_RECORD_CHANGES_SQL)
