"""Hand-sized cases of the erasure job: matching, masking, verification and the report."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from redacta import workspace
from redacta.config import ErasureConfig
from redacta.operators.reporting import verify_pairs
from redacta.sources.tables import write_bucketed

CLIENT_SCHEMA = ("token_id string, ssn string, rg string, name string, fancy_name string, contact_name string, "
                 "gender string, birthday date, inscricao_municipal int, address string, number string, "
                 "complement string, zip_code int, ibge_code int")


def client(token, ssn, complement="Apt 1"):
    # Made-up client rows for the test.
    return (token, ssn, f"RG{token}", f"Name {token}", "Shop", "Contact", "F", None, 100, "Street",
            "10", complement, 1000000, 3500000)


def body(h, ssn):
    return json.dumps({"ssn": ssn, "Hash": h})


def changed(stored):
    return sorted(r.token_id for r in stored.filter(F.col("rg") == "null").collect())


CASES = [
    ("plain match", [client("t1", "111"), client("t2", "222")], [("a", "111")], ["t1"], [("a", "SUCESSO")]),
    ("unknown subject", [client("t1", "111")], [("a", "999")], [], [("a", "FALHA")]),
    ("two records", [client("t1", "111"), client("t2", "111")], [("a", "111")], ["t1", "t2"],
     [("a", "SUCESSO"), ("a", "SUCESSO")]),
    ("two requests", [client("t1", "111")], [("a", "111"), ("b", "111")], ["t1"],
     [("a", "SUCESSO"), ("b", "SUCESSO")]),
    ("repeated miss", [client("t1", "111")], [("a", "999"), ("a", "999")], [], [("a", "FALHA"), ("a", "FALHA")]),
    ("sent again", [client("t1", "null"), client("t2", "222")], [("a", "111")], [], [("a", "FALHA")]),
    ("sentinel request", [client("t1", "null"), client("t2", "null")], [("a", "null")], ["t1", "t2"],
     [("a", "SUCESSO"), ("a", "SUCESSO")]),
    ("null subject", [client("t1", None)], [("a", None)], [], [("a", "FALHA")]),
    ("shared id", [client("t1", "111")], [("a", "111"), ("a", "999")], ["t1"], [("a", "SUCESSO")]),
]


def test_verification_reads_stored_data(spark, scratch):
    df = spark.createDataFrame([client("t1", "111")], CLIENT_SCHEMA)
    keys = spark.createDataFrame([("t1", "a")], "token_id string, Hash string")
    assert [r.Status for r in verify_pairs(df, keys).collect()] == ["FALHA"]
    masked = spark.createDataFrame([client("t1", "null")], CLIENT_SCHEMA)
    assert [r.Status for r in verify_pairs(masked, keys).collect()] == ["SUCESSO"]
    strict = ErasureConfig(verify_columns=("ssn", "name"))
    assert [r.Status for r in verify_pairs(masked, keys, strict).collect()] == ["FALHA"]


def test_upsert_rejects_null_keys(spark, scratch):
    from redacta.operators.upsert import write_back
    table = f"{scratch}/clients"
    write_bucketed(spark.createDataFrame([client("t1", "111")], CLIENT_SCHEMA), table, buckets=2)
    bad = spark.createDataFrame([client(None, "222")], CLIENT_SCHEMA)
    with pytest.raises(Exception, match="NULL key"):
        write_back(spark, table, bad, ["token_id"], f"{scratch}/work")
    assert [r.token_id for r in spark.read.parquet(table).collect()] == ["t1"]


def test_upsert_query_rejects_null_keys(spark):
    from redacta.operators.upsert import upsert
    base = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(Exception, match="NULL key"):
        upsert(base, spark.createDataFrame([(None, 2)], "k string, v int"), "k").collect()


def test_keyed_write_needs_the_recorded_bucket_count(spark, scratch):
    from redacta.operators.upsert import write_back
    df = spark.createDataFrame([client("t1", "111")], CLIENT_SCHEMA)
    df.write.parquet(f"{scratch}/plain")
    with pytest.raises(ValueError, match="_BUCKETS"):
        write_back(spark, f"{scratch}/plain", df, ["token_id"], f"{scratch}/work")
