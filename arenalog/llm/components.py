"""Connected components of links between rows, without hot keys or all pairs in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalog.llm.storage import saved


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few that connect the same nodes: each node to its smallest."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, root[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """For links (left, right) of long ids: every linked node that is not the smallest of its
    component, with that smallest node, as (node, component).

    Two steps alternate until nothing changes. In the first, each node links its larger
    neighbours to its smallest one; in the second, its smaller ones. Paths shorten by about half
    each time. Both sides of the joins are stored tables, so a node with very many links is
    split over tasks at run time. Links with a null end and self-links connect nothing.
    """
    links = saved(links.where("left != right")
                  .select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("low"))
                  .distinct(), "links")
    state = None
    while state != (state := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())):
        both = links.select("node", F.col("low").alias("other")).union(links.select("low", "node"))
        smallest = saved(both.groupBy("node").agg(F.min("other").alias("other"))
                         .select("node", F.least("node", "other").alias("low")), "smallest")
        larger = (both.where("other > node").join(smallest, "node")
                  .select(F.col("other").alias("node"), "low").distinct())
        larger = saved(larger, "links")
        smallest = saved(larger.groupBy("node").agg(F.min("low").alias("smallest")), "smallest")
        links = saved(larger.join(smallest, "node").where("low != smallest")
                      .select(F.col("low").alias("node"), F.col("smallest").alias("low"))
                      .union(smallest).distinct(), "links")
    return links.select("node", F.col("low").alias("component"))
