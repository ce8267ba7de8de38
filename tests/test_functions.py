"""Masking and status rules, and request-body parsing."""

from pyspark.sql import functions as F
from redacta.functions.masking import erasure_status, mask_integer, mask_string, normalize_status
from redacta.sources.requests import parse_deliveries


def test_scalar_truth_table(spark):
    df = spark.createDataFrame([(None,), ("null",), ("NULL",), ("",), ("SUCESSO",)], "v string")
    out = df.select("v", mask_string("v").alias("m"), erasure_status("v").alias("e"),
                    normalize_status("v").alias("n"), mask_integer(None).alias("i")).collect()
    got = {r.v: (r.m, r.e, r.n, r.i) for r in out}
    assert got[None] == ("null", "SUCESSO", "FALHA", 0)
    assert got["null"] == ("null", "SUCESSO", "FALHA", 0)
    assert got["NULL"] == ("null", "FALHA", "NULL", 0)
    assert got[""] == ("null", "FALHA", "", 0)
    assert got["SUCESSO"] == ("null", "FALHA", "SUCESSO", 0)


def test_parse_bodies(spark):
    # Bodies made up for the test, covering the malformed and odd forms.
    bodies = [
        ('{"ssn":"00000000111","Hash":"a"}', True, "00000000111", "a"),
        ('{"ssn":111,"Hash":"b"}', True, "111", "b"),
        ('{"SSN":"1","hash":"c"}', True, None, None),
        ('{"ssn":null,"Hash":"d"}', True, None, "d"),
        ('{"Hash":"e","ssn":" 1 ","extra":"x"}', True, " 1 ", "e"),
        ('{"ssn":"１２","Hash":"f"}', True, "１２", "f"),
        ('{"ssn":"1","Hash":"g"', False, None, None),
        ("ssn=1;Hash=h", False, None, None),
        ("[1, 2]", False, None, None),
        ('"text"', False, None, None),
        ("", False, None, None),
    ]
    df = spark.createDataFrame([(b,) for b, *_ in bodies], "body string")
    got = {r.body: (r.valid, r.ssn, r.Hash) for r in parse_deliveries(df).collect()}
    for body, valid, ssn, h in bodies:
        assert got[body] == (valid, ssn, h), body


def test_quarantined_identifiers_are_redacted_once(spark, scratch):
    from redacta.sources.requests import redact_quarantine

    # Made-up bodies: dotted, full-width and overlong digits, digits beside letters outside the basic plane, and none.
    bodies = {"ssn=123.456-78": "ssn=null.null-null", "\uff11\uff12 h1a 123456789012": "null h1a 123456789012",
              "\U0001d4d01 1\U0001d4d0 \U0001d7d9 \U0001f6001": "\U0001d4d01 1\U0001d4d0 null \U0001f600null", "": "", "a\n7_8": "a\nnull_null"}
    spark.createDataFrame([(k, k) for k in bodies], "id string, body string").write.parquet(f"{scratch}/quarantine")
    for run in ("a", "b"):
        stored = redact_quarantine(spark, f"{scratch}/quarantine", f"{scratch}/{run}").collect()
        assert {r.id: r.body for r in stored} == bodies
        assert {r.id: r.replaced for r in stored} == {k: v.count("null") for k, v in bodies.items()}
