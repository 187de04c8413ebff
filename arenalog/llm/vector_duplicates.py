"""Near-duplicate vectors: k-means cells, and blocked cosine products within them.

Every vector belongs to the cell of its nearest centre. It also visits each other cell that may
hold a vector close enough: cells meet halfway between their centres, so a vector further from
that border than the largest linking angle has no link beyond it. Of two cells, the vectors of
the first visit the second, so no link is lost and none is found twice.

Equal vectors are compared once. Large cells are compared in pairs of blocks, so no task holds
a whole cell, and links of a block reach the others as few as connect its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalog.llm.components import connected_components, spanning_links
from arenalog.llm.storage import read_table, saved
from arenalog.llm.vectors import by_length, drawn_vectors, fit_centres, matrix, unit, usable

CELL_VECTORS = 4000
MOST_CELLS = 1 << 14  # bounds the table of centres that every task holds
BLOCK_VECTORS = 8192
ROWS_AT_ONCE = 256


def place_in_cells(distinct: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """Each vector in its own cell and, with ``own`` false, in later ones where it may have links."""
    shared = distinct.sparkSession.sparkContext.broadcast(centres)
    reach = math.sqrt(1 - cosine * cosine) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                near = unit(matrix(part.column("vector"))) @ centres.T
                home = near.argmax(axis=1)
                between = np.linalg.norm(centres[home][:, None] - centres, axis=2)
                close = near.max(axis=1, keepdims=True) - near <= reach * between
                row, cell = np.nonzero(close & (np.arange(len(centres)) >= home[:, None]))
                placed = part.take(pa.array(row))
                yield placed.append_column("cell", pa.array(cell.astype(np.int32))).append_column(
                    "own", pa.array(home[row] == cell))

    return distinct.mapInArrow(place, "node long, vector array<float>, copies long, cell int, own boolean")


def block_pairs(placed: DataFrame) -> DataFrame:
    """Vectors of each cell dealt to pairs of blocks: the cell's own, and all that it holds."""
    blocks = lambda count: F.greatest(F.ceil(count / BLOCK_VECTORS), F.lit(1)).cast("int")
    sizes = placed.groupBy("cell").agg(blocks(F.count(F.when(F.col("own"), 1))).alias("own_blocks"),
                                       blocks(F.count("*")).alias("all_blocks"))
    sized = placed.join(sizes, "cell")
    dealt = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = (sized.where("own").withColumn("left", dealt(F.col("own_blocks"))).withColumn("right", every("all_blocks")))
    other = sized.withColumn("right", dealt(F.col("all_blocks"))).withColumn("left", every("own_blocks"))
    columns = ["cell", "left", "right", "node", "vector", "copies"]
    return (own.select(*columns, F.lit(False).alias("visits"), F.lit(True).alias("on_left"))
            .union(other.select(*columns, ~F.col("own"), F.lit(False))))


def compare_blocks(cosine: float):
    """For a pair of blocks: how many vectors each one links to, and links that connect them.

    Two vectors of the cell itself meet twice, once on either side, and count on the left; a
    visitor meets each of them once, and both count.
    """
    def compare(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        on_left, visits = rows.column("on_left").to_numpy(), rows.column("visits").to_numpy()
        vectors, node = unit(matrix(rows.column("vector"))), rows.column("node").to_numpy()
        copies = rows.column("copies").to_numpy()
        left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
        links, ends = np.zeros(len(node), np.int64), [(node[:0], node[:0])]
        for at in range(0, len(left), ROWS_AT_ONCE):
            part = left[at:at + ROWS_AT_ONCE]
            a, b = np.nonzero(vectors[part] @ vectors[right].T >= cosine)
            a, b = part[a], right[b]
            a, b = a[node[a] != node[b]], b[node[a] != node[b]]
            np.add.at(links, a, copies[b])
            np.add.at(links, b[visits[b]], copies[a[visits[b]]])
            if len(a):
                ends.append(spanning_links(node[a], node[b]))
        a, b = spanning_links(*(np.concatenate(side) for side in zip(*ends)))
        found = np.flatnonzero(links)
        return pa.table({"node": np.concatenate([node[found], a]),
                         "links": np.concatenate([links[found], np.zeros(len(a), np.int64)]),
                         "other": pa.array(np.concatenate([np.zeros(len(found), np.int64), b]),
                                           mask=np.arange(len(found) + len(a)) < len(found))})

    return compare


def link_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    Vectors of the same length with at least this cosine are linked. Those that are null, zero, or
    hold null or non-finite components have no links and are a component of their own. Rows with a
    repeated vec_id count as vectors of their own.
    """
    return by_length(vectors, lambda alike: link_alike(alike, cosine))


def link_alike(vectors: DataFrame, cosine: float) -> DataFrame:
    """``link_vectors`` for vectors whose usable ones have one length."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    distinct = saved(rows.where(usable(F.col("vector"))).groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
                     .withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    drawn = drawn_vectors(distinct)
    cells = min(MOST_CELLS, max(1, distinct.count() // CELL_VECTORS))
    if len(drawn):
        centres = fit_centres(unit(drawn), cells)
        placed = saved(place_in_cells(distinct.select("node", "vector", "copies"), centres, cosine), "vector_cells")
        found = saved(block_pairs(placed).groupBy("cell", "left", "right")
                      .applyInArrow(compare_blocks(cosine), "node long, links long, other long"), "vector_links")
    else:
        found = vectors.sparkSession.createDataFrame([], "node long, links long, other long")
    roots = connected_components(found.where("other is not null").select(F.col("node").alias("left"), F.col("other").alias("right")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = (distinct.join(links, "node", "left").join(roots, "node", "left")
              .select("vector", "copies", "first", "links", F.coalesce("component", "node").alias("root")))
    first = member.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = saved(member.join(first, "root").select(
        F.col("vector").alias("known"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id"), "vector_classes")
    return (rows.join(classes, F.col("vector") == F.col("known"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, at a cosine of 0.9."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"), cosine=0.9)
