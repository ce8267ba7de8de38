"""Web archives and near-duplicate vectors on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import numpy as np

from redacta import workspace
from redacta.llm import embedding_duplicates, warc
from redacta.llm.common import stored
from redacta.llm.components import components


def test_archives_round_trip_in_global_order(spark, scratch, monkeypatch):
    html = ["<p>é WARC/1.1\r\n\r\n" + str(i % 7) + "x" * 1200 if i % 3 else (None, "", "short")[i % 9 // 3] for i in range(120)]
    urls = [None if i == 5 else f"http://{'www.' * (i % 2)}h{i % 4}.example.com/{i % 11}?q={i}" for i in range(120)]
    rows = [(i, u, h, "clash") for i, (u, h) in enumerate(zip(urls, html))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    warc.write_warc(pages.repartition(4), f"{scratch}/warc")
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 30)
    got = warc.capture_index(stored(warc.capture_runs(spark, f"{scratch}/warc"), "captures")).orderBy("part", "place").collect()
    keys = [(r.url_key, r.time, r.page_id) for r in got]
    assert keys == sorted(keys) and len(got) == 120
    last = {h: i for i, h in enumerate(html)}
    for r in got:
        data = (html[r.page_id] or "").encode()
        again = len(data) >= 1000 and last[html[r.page_id]] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last[html[r.page_id]]) if again else ("response", None))


def test_a_damaged_payload_shows_and_times_are_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_warc(spark.createDataFrame([(0, "http://a", "fox"), (1, "http://b", "x" * 60_000)], "page_id bigint, url string, html string"), f"{scratch}/warc")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for name in workspace.list_files(spark, f"{scratch}/warc/pages=short"):
        file = Path(name.removeprefix("file:"))
        file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"fox", b"box")))
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    rows = {r.page_id: r for r in warc.capture_runs(spark, f"{scratch}/warc").collect()}
    assert rows[0].payload_digest == hashlib.sha1(b"box").hexdigest() and rows[1].payload_bytes == 60_000
    assert rows[0].time == "1970-01-01T00:00:00Z"
    warc.write_warc(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/none")
    assert warc.capture_runs(spark, f"{scratch}/none").count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rows = [(f"k{i * 7 % 23}", "t", i, "r", 0, "response") for i in range(60)]
    for k in (1, 2, 3, 7):
        runs = [sorted(rows[i::k], key=warc._order) for i in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(rows, key=warc._order)


def test_vector_links_reach_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SHARD", 100)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 32))
    vectors = np.concatenate([base + rng.normal(scale=s, size=base.shape) for s in (0, 0, 0.02, 0.05, 0.08, 0.1)] + [rng.normal(size=(240, 32))])
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 32, 1), (1002, [float("nan")] * 32, 1), (1003, [None] * 32, 1), (1004, vectors[0].tolist(), None), (1005, [], 1)]
    schema = "vec_id bigint, embedding array<double>, label int"
    got = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.arange(len(vectors)) % 60 % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    true = near.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1000, 1006))
    assert embedding_duplicates.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_near_copies_that_no_plane_cuts_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SHARD", 100)
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 150)
    rng = np.random.default_rng(5)
    # One group of different vectors with a cosine of about 0.99, among others.
    vectors = np.concatenate([rng.normal(size=64) + rng.normal(scale=0.1, size=(900, 64)), rng.normal(size=(300, 64))])
    placed = embedding_duplicates._split(spark.createDataFrame(
        [(i, "x", (v / np.linalg.norm(v)).tobytes()) for i, v in enumerate(vectors)], "id bigint, label string, unit binary"))
    assert placed.where("id < 900").count() < 3 * 900
    got = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(
        [(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label string")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()))


def test_links_of_small_groups_are_found_beside_a_large_one():
    rng = np.random.default_rng(6)
    pairs = np.repeat(rng.normal(size=(100, 32)), 2, axis=0)
    vectors = np.concatenate([rng.normal(size=32) + rng.normal(scale=0.02, size=(600, 32)), pairs])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    graph = embedding_duplicates.pruned_graph(units)
    graph[600:] = [np.empty(0, np.int64)] * 200  # no search reaches a pair
    found = list(embedding_duplicates._found(units, graph, 0.98))
    assert [len(near) for near in found] == ((units @ units.T >= 0.98).sum(axis=1) - 1).tolist()


def test_links_lost_between_shards_are_found_again(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SHARD", 50)
    monkeypatch.setattr(embedding_duplicates, "MARGIN", 0)  # planes part near vectors
    rng = np.random.default_rng(7)
    base = rng.normal(size=(200, 16))
    vectors = np.concatenate([base, base + rng.normal(scale=0.1, size=base.shape)])
    got = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(
        [(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label string")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (500, 500), (None, 3)], "a bigint, b bigint")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(201)} | {(400, 400), (500, 400)}
