"""Iterative graph algorithms as DataFrame joins and aggregates.

Each round is one join of the edge list with the current vertex values and one hash
aggregate by vertex; partial aggregation before the shuffle keeps hub vertices (a match
every player joined, a player everyone fights) cheap. Lineage is cut every few rounds with
a reliable checkpoint into the session's checkpoint folder, so a lost executor recomputes
at most a few rounds and the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalog.operators.joins import shuffled_for_join

CHECKPOINT_EVERY = 5

EDGES_PER_TASK = 1 << 18


def _cut(df: DataFrame, i: int) -> DataFrame:
    """Materialise one round: a reliable checkpoint every few rounds, a cache otherwise. The
    previous round's cache may go once an action has filled this one."""
    return df.checkpoint(eager=True) if i % CHECKPOINT_EVERY == 0 else df.cache()


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A round's join, always by shuffles. Small vertex tables would else be broadcast, which sends
    them through the driver again in every round."""
    return left.join(right.hint("merge"), keys, how)


def _tasks_needed(edges: DataFrame) -> int:
    """Partitions for what a round leaves behind. Every task reports to the driver in every round,
    so rounds have no more tasks than their edges need. Two at least: Spark doesn't take a single
    partition as laid out by key, and would shuffle the edges again."""
    return max(2, edges.count() // EDGES_PER_TASK + 1)


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; returns (node, rank).

    See :func:`pagerank_by_group`, of which this is the case of one graph."""
    ranks = pagerank_by_group(edges.withColumn("_group", F.lit("")), "_group", src, dst, weight, damping, tol)
    return ranks.select("node", "rank")


def pagerank_by_group(edges: DataFrame, group: str, src: str = "src", dst: str = "dst", weight: str = "w",
                      damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank of many graphs at once; returns (group, node, rank).

    Within each group, ``r(v) = (1-d)/N + d * (sum over edges u->v of r(u) w(u,v) / W(u) + D/N)``
    where ``D`` is the rank held by nodes without outgoing edges. A group iterates until its own
    summed absolute change falls below ``tol``; then its ranks stay and its edges are no longer
    read. Parallel edges add their weights. One row of figures per group and round passes
    through the driver, so groups must be few, like seasons.
    """
    e = (edges.groupBy(F.col(group).alias("grp"), F.col(src).alias("src"), F.col(dst).alias("dst"))
              .agg(F.sum(weight).cast("double").alias("w")))
    e = e.checkpoint(eager=True)
    tasks = _tasks_needed(e)
    # Edges and ranks stay in the same layout, so rounds shuffle only what flows along the edges.
    by_src = e.repartition(tasks, "grp", "src")
    norm = (_join(by_src, by_src.groupBy("grp", "src").agg(F.sum("w").alias("out_weight")), ["grp", "src"])
            .select("grp", "src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    norm = norm.cache()  # a checkpoint would forget the layout
    nodes = (e.select("grp", F.col("src").alias("node"), F.lit(True).alias("has_out"))
              .union(e.select("grp", "dst", F.lit(False)))
              .groupBy("grp", "node").agg(F.max("has_out").alias("has_out")))
    nodes = nodes.checkpoint(eager=True)
    figures = nodes.groupBy("grp").agg(F.count("*").alias("n"), F.count_if(~F.col("has_out")).alias("ends")).collect()
    sizes = {r["grp"]: r["n"] for r in figures}
    dangling = {r["grp"]: r["ends"] / r["n"] for r in figures}

    def per_group(values: dict) -> Column:
        """The value of a row's group; null for groups that are no longer in ``values``."""
        pairs = [F.lit(x) for item in values.items() for x in item]
        return F.create_map(*pairs)[F.col("grp")]

    if not sizes:
        return nodes.select(F.col("grp").alias(group), "node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("grp", "node", "has_out", (1.0 / per_group(sizes)).alias("rank"))
    held, active = None, sizes
    for i in count(1):
        moving = F.col("grp").isin(list(active))
        at_src = ranks.select("grp", F.col("node").alias("src"), "rank")
        flow = (_join(norm.where(moving), at_src, ["grp", "src"])
                .select("grp", F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("inflow"),
                        F.lit(None).cast("boolean").alias("has_out"), F.lit(None).cast("double").alias("_old")))
        base = per_group({g: (1.0 - damping) / n + damping * dangling[g] / n for g, n in active.items()})
        # Each node's own row joins the sum of what flows in, which saves a join with the ranks before.
        new = (flow.union(ranks.select("grp", "node", F.lit(0.0), "has_out", "rank"))
                   .groupBy("grp", "node")
                   .agg(F.sum("inflow").alias("inflow"), F.max("has_out").alias("has_out"), F.max("_old").alias("_old"))
                   .select("grp", "node", "has_out",
                           F.coalesce(base + F.lit(damping) * F.col("inflow"), "_old").alias("rank"), "_old")
                   .repartition(tasks, "grp", "node"))
        new = _cut(new, i)
        # One pass gives both the changes of this round and the next round's dangling mass.
        figures = new.where(moving).groupBy("grp").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("change"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling")).collect()
        if held is not None:
            held.unpersist()
        held, ranks = new, new.drop("_old")
        dangling = {r["grp"]: r["dangling"] for r in figures}
        active = {r["grp"]: sizes[r["grp"]] for r in figures if r["change"] >= tol}
        if not active:
            norm.unpersist()
            return ranks.select(F.col("grp").alias(group), "node", "rank")


def connected_components(members: DataFrame, item: str, group: str) -> DataFrame:
    """Components of items linked by sharing a group, as (item, component).

    The graph stays bipartite (item to group membership), so a group with many members is
    never expanded into all member pairs. Labels propagate as minimums: each group takes
    the smallest label of its members, each item the smallest label of its groups, until
    no label changes. The component label is the smallest item id reachable.
    """
    links = members.select(F.col(item).alias("item"), F.col(group).alias("grp")).distinct()
    links = links.checkpoint(eager=True)
    tasks = _tasks_needed(links)
    labels = links.select("item").distinct().select("item", F.col("item").alias("label"))
    held = None
    for i in count(1):
        group_label = (_join(links, shuffled_for_join(labels, "item"), ["item"])
                            .groupBy("grp").agg(F.min("label").alias("glabel")))
        new = (_join(links, shuffled_for_join(group_label, "grp"), ["grp"])
                    .groupBy("item").agg(F.min("glabel").alias("label")))
        new = (_join(new, labels.select("item", F.col("label").alias("_old")), ["item"])
                  .select("item", F.least("label", "_old").alias("label"), "_old")
                  .repartition(tasks, "item"))
        new = _cut(new, i)
        changed = new.filter(F.col("label") != F.col("_old")).count()
        if held is not None:
            held.unpersist()
        held = new
        labels = new.drop("_old")
        if changed == 0:
            break
    return labels.select(F.col("item"), F.col("label").alias("component"))
