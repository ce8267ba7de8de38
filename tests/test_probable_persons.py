"""Records of one person without a shared identifier, among made-up strangers."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest

from redacta.operators.persons import fit_agreement, probable_persons
from redacta.queries.linkage import probable_same_person

SCHEMA = "token_id string, ssn string, rg string, name string, birthday date, zip_code int, number string"


def table(spark, folder, people):
    """200 strangers, some of them with one name or the placeholder birthday, and ``people``."""
    rng = random.Random(1)
    unknown = datetime.date(1900, 1, 1)
    rows = [(f"s{i:03}", f"{i:011}", None, "Common Name" if i % 4 == 0 else f"Stranger {i}",
             unknown if i % 5 == 0 else datetime.date(1950, 1, 1) + datetime.timedelta(rng.randrange(20_000)), 10_000 + i, str(i)) for i in range(200)]
    spark.createDataFrame(rows + people, SCHEMA).write.parquet(f"{folder}/pii_records.parquet")
    return {(r.person, r.token_id) for r in probable_same_person(spark, folder).collect()}


def test_people_are_found_and_strangers_are_not(spark, scratch):
    day = datetime.date(1980, 5, 6)
    people = []
    for i in range(12):  # one person each, written twice
        people += [(f"a{i:02}", f"9{i:010}", None, f"Jos\u00e9  P\u00e3o {i}", day + datetime.timedelta(i), 500 + i, "7"),
                   (f"b{i:02}", None, f"rg{i}", f"JOSE PAO {i}", day + datetime.timedelta(i), None if i == 3 else 500 + i, "7")]
    people += [("c1", "777", None, "Same Id", day, 900, "1"), ("c2", "777", None, "Same Id", day, 900, "1"),  # already linked
               ("d1", "801", None, "Ann House", day, 901, "2"), ("d2", "802", None, "Bob House", None, 901, "2"),  # one household
               ("e1", "null", "null", "null", None, None, "null"), ("e2", "null", "null", "null", None, None, "null")]  # erased
    assert table(spark, scratch, people) == {(f"a{i:02}", f"{t}{i:02}") for i in range(12) for t in "ab"}


def test_no_people_without_agreement(spark, scratch):
    assert table(spark, scratch, []) == set()


def test_empty_and_single_rows(spark, scratch):
    for i, rows in enumerate([[], [("a", "n", None, "p")], [("a", None, None, None), ("b", None, None, None)]]):
        spark.createDataFrame(rows, "token_id string, n string, b string, p string").write.parquet(f"{scratch}/{i}")
        assert probable_persons(spark.read.parquet(f"{scratch}/{i}"), ["n", "b", "p"]).collect() == []


def test_counts_that_chance_explains_are_no_people():
    chance = [0.01, 0.02, 0.03]
    total = 1e6
    pairs = {(1, 1, 1): 6.0, (1, 1, 0): total * 0.01 * 0.02 * 0.97, (1, 0, 1): total * 0.01 * 0.98 * 0.03, (0, 1, 1): total * 0.99 * 0.02 * 0.03}
    assert fit_agreement(pairs, total, chance)[0] * total < 10
    share, agree = fit_agreement(pairs | {(1, 1, 1): 5006.0}, total, chance)
    assert share * total == pytest.approx(5000, rel=0.05) and min(agree) > 0.9


def test_blocks_equal_all_pairs(spark, scratch):
    """Made-up people with up to three records, some values of which are missing, changed or common."""
    rng = random.Random(8)
    rows = []
    for i in range(150):
        person = [f"{c}{rng.randrange(3) if rng.random() < 0.1 else i + 10}" for c in "nbp"]
        for _ in range(rng.choice([1, 1, 2, 3])):
            rows.append((f"{len(rows):04}", *[None if (x := rng.random()) < 0.1 else f"{v}x{len(rows)}" if x < 0.15 else v for v in person]))
    total = len(rows) * (len(rows) - 1) / 2
    counts = [Counter(r[c] for r in rows if r[c]) for c in (1, 2, 3)]
    known = [sum(c.values()) for c in counts]
    chance = [sum(n * (n - 1) for n in c.values()) / (k * (k - 1)) for c, k in zip(counts, known)]
    pairs = {(a, b): tuple(None if not x or not y else int(x == y) for x, y in zip(a[1:], b[1:])) for a, b in combinations(rows, 2)}
    share, agree = fit_agreement({p: n for p, n in Counter(pairs.values()).items() if p.count(1) > 1}, total, chance)
    person, surest = {r[0]: r[0] for r in rows}, {}
    for (a, b), pattern in pairs.items():
        if pattern.count(1) < 2:
            continue
        odds = share / (1 - share)
        for i, same in enumerate(pattern):
            if same is not None:
                odds *= agree[i] * (known[i] - 1) / (counts[i][a[i + 1]] - 1) if same else (1 - agree[i]) / (1 - chance[i])
        if odds / (1 + odds) >= 0.95:
            low, high = sorted((person[a[0]], person[b[0]]))
            person = {k: low if v == high else v for k, v in person.items()}
            surest |= {r[0]: max(surest.get(r[0], 0), odds / (1 + odds)) for r in (a, b)}
    spark.createDataFrame(rows, "token_id string, n string, b string, p string").write.parquet(scratch)
    got = {r.token_id: (r.person, r.probability) for r in probable_persons(spark.read.parquet(scratch), ["n", "b", "p"]).collect()}
    assert len(surest) > 100
    assert {k: v[0] for k, v in got.items()} == {k: person[k] for k in surest}
    assert all(got[k][1] == pytest.approx(v) for k, v in surest.items())
