"""Vector and url operators against plain numpy, on rows made up for the tests."""

import numpy as np
import pyspark.sql.functions as F

from arenalog.llm import nearest, urls, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 16)).astype(np.float32)
    near = base[:60] + rng.normal(scale=0.1, size=(60, 16)).astype(np.float32)
    rows = np.concatenate([base, near, base[:40]])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    return rows, [(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]


def test_links(spark):
    rows, table = made_up_vectors()
    found = {r["vec_id"]: r for r in vector_duplicates.link_vectors(spark.createDataFrame(table, SCHEMA), 0.9).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [found[i]["n_links"] for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1005))
    assert vector_duplicates.link_vectors(spark.createDataFrame([], SCHEMA), 0.9).count() == 0


def test_nearest(spark):
    rows, table = made_up_vectors()
    found = nearest.search_vectors(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 20 == 0, 5).collect()
    right = total = 0
    for query in range(0, len(rows), 20):
        score = rows.astype(float) @ rows[query].astype(float)
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -score))[:5].tolist()
        got = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(got) == 5
        right, total = right + len(set(got) & set(best)), total + 5
    assert right >= 0.9 * total
    assert nearest.search_vectors(spark.createDataFrame([], SCHEMA), F.lit(True), 5).count() == 0


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "http://A.example.org/es/1?x", "<a href='http://bad.example.net/'>"), (2, "https://b.com/de/1", None),
        (3, None, None), (4, "no url", ""), (5, "http://bad.example.net#x", "<a href=//b.com/>")],
        "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages).collect()}
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[2] == ("b.com", "/de/1", "com/de/", "block")
    assert found[3] == found[4] == ("", "", None, "allow")
    assert found[5] == ("bad.example.net", "", None, "block")  # it links to a blocked host
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_nearest_in_many_lists_without_clusters(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_VECTORS", 8)
    rows = np.random.default_rng(7).normal(size=(6000, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)], SCHEMA)
    found = nearest.search_vectors(table, F.col("vec_id") % 20 == 0, 10).collect()
    score = rows[::20].astype(float) @ rows.astype(float).T
    score[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = {(20 * q, int(v)) for q, row in enumerate(score) for v in np.argsort(-row)[:10]}
    assert len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.97 * len(best)


def test_hosts_link_up_to_the_registered_domain(spark):
    pages = spark.createDataFrame([("www.site.com", ""), ("a.b.shop.co.uk", "<a href='//m.far.net/'>"), ("10.0.0.1", "")],
                                  "host string, html string")
    assert {tuple(r) for r in urls.host_edges(pages).collect()} == {
        ("www.site.com", "site.com"), ("a.b.shop.co.uk", "b.shop.co.uk"), ("b.shop.co.uk", "shop.co.uk"),
        ("a.b.shop.co.uk", "m.far.net"), ("m.far.net", "far.net")}


def test_distrust_reaches_hosts_far_from_every_rule(spark):
    chain = [(i, f"http://h{i}.net/", f"<a href='http://h{i + 1}.net/'>") for i in range(14)]
    pages = spark.createDataFrame([*chain, (14, "http://h14.net/", "")], "page_id long, url string, html string")
    found = urls.judge_urls(pages, rules=(("h14.net", "/", "block"),)).collect()
    assert [r["verdict"] for r in found] == ["block"] * 15


def test_vectors_of_every_length_are_compared_with_their_like(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=3 + i % 2).astype(np.float32), 0) for i in range(60)]
    rows += [(100 + i, rows[i][1], 0) for i in range(4)] + [(200, np.ones(2, np.float32), 0)]
    table = spark.createDataFrame([(i, v.tolist(), n) for i, v, n in rows] + [(300, None, 0), (301, [0.0, 0.0], 0)], SCHEMA)
    cosine = lambda a, b: a.astype(float) @ b.astype(float) / np.linalg.norm(a.astype(float)) / np.linalg.norm(b.astype(float))
    like = {i: [(j, w) for j, w, _ in rows if j != i and len(w) == len(v)] for i, v, _ in rows}
    links = {i: {j for j, w in like[i] if cosine(v, w) >= 0.9} for i, v, _ in rows} | {300: set(), 301: set()}
    smallest = {i: i for i in links}
    for _ in links:
        smallest = {i: min([smallest[i], *(smallest[j] for j in near)]) for i, near in links.items()}
    found = vector_duplicates.link_vectors(table, 0.9).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (len(links[i]), smallest[i]) for i in links}
    near = nearest.search_vectors(table, F.col("vec_id") % 20 == 0, 5).collect()
    for i, v, _ in rows:
        if i % 20 == 0:
            best = sorted((-(v.astype(float) @ w.astype(float)), j) for j, w in like[i])[:5]
            assert [r["vec_id"] for r in sorted(near, key=lambda r: r["rank"]) if r["query_id"] == i] == [j for _, j in best]
