"""Properties of erasure on generated inputs, and equality of the two drain modes."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redacta.operators.masking import mask_columns
from redacta.operators.matching import match_pairs, matched_records
from redacta.operators.reporting import build_report, classify_erasure
from tests.helpers import rows_of

SUBJECTS = st.sampled_from(["111", "222", "333", "null", " 111", None])
CLIENTS = st.lists(SUBJECTS, min_size=1, max_size=8)
REQUESTS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), SUBJECTS), max_size=6)


def frames(spark, clients, requests):
    # Made-up client and request rows for the property checks.
    table = spark.createDataFrame([(f"t{i}", s, f"rg{i}", "Name", None) for i, s in enumerate(clients)],
                                  "token_id string, ssn string, rg string, name string, complement string")
    reqs = spark.createDataFrame(requests, "Hash string, ssn string")
    return table, reqs


def erase(table, reqs):
    hit = matched_records(table, reqs).select("token_id").withColumn("_hit", F.lit(True))
    joined = table.join(hit, "token_id", "left")
    return mask_columns(joined, when=F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit").select(*table.columns)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(clients=CLIENTS, requests=REQUESTS)
def test_erasure_properties(spark, clients, requests):
    table, reqs = frames(spark, clients, requests)
    once = erase(table, reqs)
    rows = once.collect()
    assert sorted(r.token_id for r in rows) == sorted(f"t{i}" for i in range(len(clients)))
    wanted = {s for _, s in requests if s is not None}
    for r in rows:
        original = clients[int(r.token_id[1:])]
        if original in wanted:
            assert (r.ssn, r.rg, r.name, r.complement) == ("null", "null", "null", "null")
        else:
            assert r.ssn == original and r.rg == f"rg{r.token_id[1:]}"
    assert rows_of(erase(once, reqs).collect()) == rows_of(rows)
    keys = match_pairs(table, reqs, record_columns=["token_id"]).select("token_id", "Hash")
    verified = classify_erasure(once.select("token_id", "ssn").join(keys, "token_id"))
    report = build_report(verified, reqs).collect()
    reported = {r.Hash for r in report}
    assert {h for h, _ in requests if h is not None} <= reported
    assert all(r.Status == "SUCESSO" for r in verified.collect())


def test_request_order_does_not_matter(spark):
    table, reqs = frames(spark, ["111", "222", "null", None], [("a", "111"), ("b", "null"), ("c", "9")])
    forward = rows_of(erase(table, reqs).collect())
    backward = rows_of(erase(table, reqs.orderBy(F.desc("Hash"))).collect())
    assert forward == backward


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 3), st.integers(0, 50),
                               st.sampled_from(["a", "b", None])), min_size=1, max_size=12))
def test_latest_per_key_matches_python(spark, rows):
    from redacta.operators.upsert import latest_per_key

    # Duplicate the rows so exact copies are present, as in a feed delivered twice.
    df = spark.createDataFrame(rows + rows[:2], "k string, ts int, seq int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["ts", "seq"]).collect())
    best = {}
    for k, ts, seq, v in rows:
        cand = (ts, seq, v is not None, v or "")
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, ts, seq, v))
    assert got == sorted(x for _, x in best.values())


def test_missing_ranges_cross_block_borders(spark):
    from redacta.operators.gaps import missing_ranges
    held = [-7, -6, 0, 1, 2, 2, 9, 10, 11, 40, 41, None]
    rows = missing_ranges(spark.createDataFrame([(n,) for n in held], "n bigint"), "n", block=10).collect()
    assert sorted(map(tuple, rows)) == [(-5, -1, 5), (3, 8, 6), (12, 39, 28)]
    assert missing_ranges(spark.createDataFrame([], "n bigint"), "n").count() == 0
