"""What linking records and looking for typing slips hold while they run."""

from __future__ import annotations

from redacta import workspace
from redacta.operators import linkage
from redacta.operators.linkage import connected_components


def test_only_shared_values_are_stored_as_links(spark, scratch, monkeypatch):
    monkeypatch.setattr(workspace, "work_root", lambda spark: scratch)
    edges = spark.createDataFrame([(f"t{i}", f"v{i}") for i in range(50)] + [("t1", "x"), ("t2", "x"), ("t3", "v2"), ("t2", "x")], "token_id string, link string")
    found = connected_components(edges.select("token_id").distinct(), edges).filter("component != token_id").collect()
    assert sorted(map(tuple, found)) == [("t2", "t1"), ("t3", "t1")]
    stored = [spark.read.parquet(f"{scratch}/redacta/{name}").count() for name in workspace.subfolders(spark, f"{scratch}/redacta")]
    assert stored and max(stored) == 2


def test_links_of_few_shared_values_do_not_shuffle_the_table_again(spark, monkeypatch):
    plans, store, size = [], linkage._stored, "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(linkage, "_stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    rows = [(f"t{i}", f"v{i}") for i in range(30)] + [("t4", "v3"), ("t5", "x"), ("t6", "x"), ("t7", "x"), ("t3", "x"), ("t8", None), ("t9", None)]
    edges = spark.createDataFrame(rows, "token_id string, link string")
    spark.conf.set(size, "-1")
    try:
        found = connected_components(edges.select("token_id").distinct(), edges).filter("component != token_id").collect()
    finally:
        spark.conf.unset(size)
    assert sorted(map(tuple, found)) == [(f"t{i}", "t3") for i in (4, 5, 6, 7)]
    assert not any("SortMergeJoin" in plan for plan in plans[:2])
