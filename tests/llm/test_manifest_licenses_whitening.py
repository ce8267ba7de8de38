"""The dataset manifest, licence scan and whitening against plain Python versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from redacta.llm import licenses, manifest, whitening

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank string, digest string, words string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(r):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1])))


def tree(digests):
    """The root of a run-of-16 tree and, per leaf, the siblings on each level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, k in enumerate(at):
            run = digests[k // 16 * 16:k // 16 * 16 + 16]
            paths[i].append((run[:k % 16], run[k % 16 + 1:]))
        digests, at = [h(*digests[i:i + 16]) for i in range(0, len(digests), 16)], [k // 16 for k in at]
    return digests[0], paths


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** levels)
    rng = random.Random(8)
    names = ["hot"] * 300 + ["é"] * 17 + ["z"] * 16 + [None] * 5 + ["", "lone"] + [f"s{i}" for i in range(20)]
    rows = [(i, rng.choice([None, "", "Ünder the OAK", "x" * 50_000, "a"]), rng.choice(["en", None]), s, rng.choice([None, 7]), "r", "d", "w") for i, s in enumerate(names)]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in manifest.proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=("digest",)).withColumn(
        "proof", manifest.proof_digest(F.col("path"))).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()}
    order = sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0]))
    trees = [(list(rs), s) for s, rs in ((s, list(rs)) for s, rs in groupby(order, key=lambda r: r[3]))]
    roots = [tree([plain_leaf(r) for r in rs]) for rs, _ in trees]
    root, tops = tree([r for r, _ in roots])
    assert len(got) == len(rows)
    for (rs, _), (subroot, paths), top in zip(trees, roots, tops):
        for r, path in zip(rs, paths):
            found = got[r[0]]
            assert (found.leaf, found.subroot, found.root, found.again, found.digest) == (plain_leaf(r), subroot, root, root, "d")
            assert found.proof == h(*(d for a, b in path + top for d in a + b))


def test_manifest_of_odd_tables(spark):
    assert manifest.proofs(spark.createDataFrame([], SCHEMA)).count() == 0
    one = manifest.proofs(spark.createDataFrame([(None, None, None, None, None, "", "", "")], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == h("-----") and one.path == []
    twice = manifest.proofs(spark.createDataFrame([(1, "a", None, "s", None, "", "", "")] * 2, SCHEMA)).collect()
    assert [r.root for r in twice] == [h(twice[0].leaf, twice[0].leaf)] * 2


def test_license_phrases_equal_a_plain_search(spark):
    rng = random.Random(9)
    vocabulary = "under the MIT License apache version 2 CC by nc 2.0 é fox \u212aK İ brown".split(" ")
    texts = [rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [f"{rng.choice(vocabulary)} {p.text.title()}! {t}" for p in licenses.PHRASES for t in texts[:40]]
    texts += [None, "", "under the mit license", "Under the MIT\nlicense under the MIT license", "fox " * 40_000 + "CC-BY-NC 4.0", "cc by cc by nc by nc"]
    found = licenses.summary(licenses.license_places(spark.createDataFrame([(i, t, None, None, None, "r", "d", "w") for i, t in enumerate(texts)], SCHEMA)))
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(k, p.label) for p in licenses.PHRASES for k in range(len(words)) if words[k:k + len(p.text.split())] == p.text.split()]
        starts = [k for k, _ in places]
        assert rows[i][1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))), text
        assert rows[i].score == 1.0 if places else 0 <= rows[i].score < 1.0 or rows[i].labels


def test_edited_notices_are_found_by_their_rare_words(spark):
    notice = next(n for n in licenses.NOTICES if n.label == "bsd").text
    texts = [f"see: {notice}, provided", notice.replace("with or without", "with and without"), notice.replace("binary", "other"), "the source of the fox", "Licensed under the GNU General Public License, version 3."]
    rows = licenses.summary(licenses.license_places(spark.createDataFrame([(0, t, None, None, None, "", "", "") for t in texts], SCHEMA))).collect()
    assert sorted((r.labels, r.base_labels, r.score == 1.0) for r in rows) == [("", "", False)] * 2 + [("bsd", "", False), ("bsd", "", True), ("gpl", "", True)]
    assert licenses.license_places(spark.createDataFrame([], SCHEMA)).count() == 0


VECTORS = "vec_id bigint, embedding array<float>, label int, x string, width string"


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    base = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    vectors = np.concatenate([base, base[:40], np.repeat(base[:1], 100, axis=0)])
    odd = [None, [], [float("nan")] * 20, [None] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0, "x", "w") for i, v in enumerate(vectors)] + [(1000 + i, v, 1, "x", "w") for i, v in enumerate(odd)]
    got = whitening.whitened(spark.createDataFrame(rows, VECTORS).repartition(6)).collect()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    cov = np.cov(fit.T.astype(float), bias=True)
    values = np.linalg.eigvalsh(cov)[::-1]
    assert len(got) == 16 * len(vectors) and {r.vec_id for r in got} == set(range(len(vectors)))
    out = np.zeros((len(vectors), 16))
    for r in got:
        out[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    centred = x - sums / n
    back = np.linalg.lstsq(centred, out, rcond=None)[0] * np.sqrt(values[:16])
    assert np.allclose(back.T @ back, np.eye(16), atol=1e-6) and np.allclose(cov @ back, back * values[:16], rtol=1e-6, atol=1e-4 * values[0])


def test_whitening_of_odd_vectors(spark):
    def result(vectors):
        return whitening.whitened(spark.createDataFrame([(i, v, 0, "x", "w") for i, v in enumerate(vectors)], VECTORS)).collect()

    assert result([]) == result([None, [None]]) == result([[1.0, 2.0]] * 3) == []
    assert {(r.vec_id, r.component, r.n, round(r.whitened)) for r in result([[0.0, 1.0], [1.0, 1.0], [1.0, 1.0]])} == {(0, 1, 2, -1), (1, 1, 2, 1), (2, 1, 2, 1)}
    far = result([[1e15, 0.0], [-1e15, 0.0], [0.0, 3.0]])  # squares beyond a long
    assert {r.deviation for r in far if r.vec_id < 2} == {None} and all(r.identity_error < 1e-6 for r in far)
