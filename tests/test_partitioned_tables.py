"""Erasure and upserts in tables that are partitioned by a column of their own."""

from __future__ import annotations

import pytest

from redacta import workspace
from redacta.operators import upsert
from redacta.operators.upsert import merge_moving, write_back
from redacta.sources.tables import read_partitioned

COLUMNS = "token_id string, ssn string, rg string, name string, fancy_name string, contact_name string, gender string, " \
          "address string, number string, complement string, month string"


@pytest.fixture()
def table(spark, scratch) -> str:
    # Made-up client rows; the month 01 would become 1 if it were read as a number.
    rows = [(t, s, *[f"{t} secret"] * 8, m) for t, s, m in [
        ("t1", "111", "01"), ("t2", "222", "01"), ("t3", "111", None), ("t4", "444", "02"), ("t5", None, "03")]]
    path = f"{scratch}/clients"
    spark.createDataFrame(rows, COLUMNS).write.partitionBy("month").parquet(path)
    return path


@pytest.mark.parametrize("moves", range(1, 5))
def test_a_crash_at_any_move_loses_nothing(spark, scratch, table, monkeypatch, moves):
    updates = spark.createDataFrame([("t2", "new", "01"), ("t3", "new", None), ("t6", "new", "04")], "token_id string, ssn string, month string")
    real, left = workspace.rename, iter(range(moves))

    def crashing(*args):
        if next(left, None) is None:
            raise OSError("simulated crash")
        real(*args)

    with monkeypatch.context() as failing:
        failing.setattr(upsert.workspace, "rename", crashing)
        with pytest.raises(OSError):
            write_back(spark, table, updates, work_dir=f"{scratch}/work", partition_by="month")
    write_back(spark, table, updates, work_dir=f"{scratch}/work", partition_by="month")
    assert {(r.token_id, r.ssn, r.month) for r in read_partitioned(spark, table).collect()} == {
        ("t1", "111", "01"), ("t2", "new", "01"), ("t3", "new", None), ("t4", "444", "02"), ("t5", None, "03"), ("t6", "new", "04")}


def test_upsert_replaces_inserts_and_keeps(spark, scratch, table):
    updates = spark.createDataFrame([("t2", "new", "01"), ("t3", "new", None), ("t6", "new", "04")], "token_id string, ssn string, month string")
    write_back(spark, table, updates, work_dir=f"{scratch}/work", partition_by="month")
    assert {(r.token_id, r.ssn, r.month) for r in read_partitioned(spark, table).collect()} == {
        ("t1", "111", "01"), ("t2", "new", "01"), ("t3", "new", None), ("t4", "444", "02"), ("t5", None, "03"), ("t6", "new", "04")}


def test_merge_moves_rows_between_partitions(spark, scratch, table, monkeypatch):
    untouched = workspace.list_files(spark, f"{table}/month=02")
    # t5 leaves month 03 empty, t3 leaves the NULL partition, and t7 opens one whose name needs escapes.
    updates = spark.createDataFrame([("t1", "new", "01"), ("t3", "new", "01"), ("t5", "new", None), ("t7", "new", "a/b+c d")],
                                    "token_id string, ssn string, month string")
    # The first run fails after the staged copy is complete; the second goes on from it.
    with monkeypatch.context() as failing:
        failing.setattr(upsert.workspace, "subfolders", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_moving(spark, table, updates, "token_id", "month", f"{scratch}/work")
    want = {("t1", "new", "01"), ("t2", "222", "01"), ("t3", "new", "01"), ("t4", "444", "02"), ("t5", "new", None), ("t7", "new", "a/b+c d")}
    for work in ("work", "again"):
        moves = merge_moving(spark, table, updates, "token_id", "month", f"{scratch}/{work}")
        assert sorted((tuple(r) for r in read_partitioned(spark, table).select("token_id", "ssn", "month").collect()), key=repr) == sorted(want, key=repr)
        assert workspace.list_files(spark, f"{table}/month=02") == untouched
        if work == "work":
            assert {tuple(r) for r in moves.select("token_id", "known", "old_place", "new_place").collect()} == {
                ("t1", True, "01", "01"), ("t3", True, None, "01"), ("t5", True, "03", None), ("t7", False, None, "a/b+c d")}
    back = spark.createDataFrame([("t7", "back", "02")], "token_id string, ssn string, month string")
    merge_moving(spark, table, back, "token_id", "month", f"{scratch}/back")
    assert {(r.token_id, r.month) for r in read_partitioned(spark, table).collect()} == {
        ("t1", "01"), ("t2", "01"), ("t3", "01"), ("t4", "02"), ("t5", None), ("t7", "02")}
