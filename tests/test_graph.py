"""Graph algorithms against plain Python versions on small graphs."""

from collections import defaultdict

from arenalog import schemas as S
from arenalog.operators import graph
from arenalog.operators.graph import connected_components, pagerank


def _pagerank_plain(edges, d=0.85, tol=1e-12):
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    n = len(nodes)
    w = defaultdict(float)
    for u, v in edges:
        w[(u, v)] += 1.0
    out = defaultdict(float)
    for (u, _), x in w.items():
        out[u] += x
    r = {v: 1.0 / n for v in nodes}
    while True:
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (u, v), x in w.items():
            new[v] += d * r[u] * x / out[u]
        if sum(abs(new[v] - r[v]) for v in nodes) < tol:
            return new
        r = new


def test_pagerank_small_graph(spark):
    # made-up graph: a cycle, a repeated edge and a node with no outgoing edge
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("a", "c"), ("d", "a"), ("b", "e")]
    df = spark.createDataFrame([(u, v, 1.0) for u, v in edges], "src string, dst string, w double")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _pagerank_plain(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def _components_plain(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for item, grp in pairs:
        by_group[grp].append(item)
        find(item)
    for items in by_group.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {x: find(x) for x in parent}
    smallest = {}
    for x, root in roots.items():
        smallest[root] = min(smallest.get(root, x), x)
    return {x: smallest[root] for x, root in roots.items()}


def test_components_small(spark):
    # made-up memberships: two communities joined through a chain, one loner
    pairs = [("u3", "g1"), ("u1", "g1"), ("u2", "g2"), ("u3", "g2"), ("u4", "g3"), ("u9", "g4"),
             ("u5", "g5"), ("u4", "g5"), ("u2", "g5")]
    df = spark.createDataFrame(pairs, "item string, grp string")
    got = {r["item"]: r["component"] for r in connected_components(df, "item", "grp").collect()}
    assert got == _components_plain(pairs)


def test_rounds_send_no_vertices_through_the_driver(spark, monkeypatch):
    """Even small vertex tables are shuffled, not broadcast, in every round."""
    plans, cut = [], graph._cut

    def watched(df, i):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df, i)

    monkeypatch.setattr(graph, "_cut", watched)
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "a", 1.0)], "src string, dst string, w double")
    pagerank(edges, tol=0.2).collect()
    ranked = len(plans)
    connected_components(edges, "src", "dst").collect()
    assert 0 < ranked < len(plans)
    assert all("SortMergeJoin" in plan and "Broadcast" not in plan for plan in plans)


def test_small_rounds_have_few_tasks(spark, monkeypatch):
    """Rounds have as many tasks as their edges need, not as many as the session's shuffles."""
    tasks, cut = [], graph._cut

    def watched(df, i):
        done = cut(df, i)
        tasks.append(done.rdd.getNumPartitions())
        return done

    monkeypatch.setattr(graph, "_cut", watched)
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "a", 1.0)], "src string, dst string, w double")
    pagerank(edges, tol=1e-2).collect()
    ranked = len(tasks)
    connected_components(edges, "src", "dst").collect()
    assert 5 < ranked < len(tasks)
    assert max(tasks) <= 2
