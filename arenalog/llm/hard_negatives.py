"""Mine hard negatives: vectors of another label that score close to an anchor's positives.

Anchors are compared with all vectors in blocks, without computing every score. The anchors of a
block form a minimum spanning tree. By the triangle inequality, the scores of an anchor and of its
parent differ by the length of the edge between them times the candidate's norm at most. So bounds
go down the tree, and a score is computed only where its bounds reach into the range that an anchor
still looks for. The closer anchors lie together, the fewer scores are left to compute.

One pass over the vectors finds the positives of up to ``PASS_ANCHORS`` anchors, and a second one
their negatives. More anchors take more passes, so a task's memory doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalog.llm.storage import saved
from arenalog.session import new_run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# Scores of negatives lie between these shares of the positive's score, in percent.
LOWEST, HIGHEST = 30, 90
TREE_ANCHORS = 1024
PASS_ANCHORS = 16 * TREE_ANCHORS
COMPARED_ROWS = 2048
# An anchor's scores are computed for all rows of a batch if more than this share needs them.
DENSE = 1 / 16
# Up to this product of norms, sums of integers are exact in double precision. Beyond it, they take
# extended precision, which is slower.
EXACT = float(1 << 53)
# Longer vectors could have scores beyond 64 bits.
LONGEST = float(1 << 31)
NO_ID = (1 << 63) - 1
# Vectors are spread over tasks of about so many.
TASK_ROWS = 100_000

FOUND = "anchor long, positive int, row long, vec_id long, score long"
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


@dataclass
class Tree:
    """Anchors in an order that puts parents first; the first anchor is the root."""

    rows: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    levels: list[np.ndarray]


def spanning_tree(rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """A minimum spanning tree over the distances of ``vectors``."""
    count = len(rows)
    order, parents, edges = [0], np.full(count, -1), np.zeros(count)
    depth, near = np.zeros(count, int), np.full(count, np.inf)
    left = np.ones(count, bool)
    left[0] = False
    for _ in range(count - 1):
        away = np.linalg.norm(vectors - vectors[order[-1]], axis=1)
        closer = left & (away < near)
        near[closer], parents[closer] = away[closer], order[-1]
        new = int(np.where(left, near, np.inf).argmin())
        left[new], edges[new], depth[new] = False, near[new], depth[parents[new]] + 1
        order.append(new)
    return Tree(rows, labels, vectors, parents, edges, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)])


def bounded_scores(tree: Tree, vectors: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Per level of the tree: its anchors, their scores with all ``vectors``, and which are exact.

    Scores outside an anchor's range from ``low`` to ``high`` may be missing, but none within it.
    """
    norms = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
    scores = errors = np.zeros((0, len(vectors)))
    place = np.zeros(len(tree.rows), int)
    for level in tree.levels:
        if tree.parents[level[0]] < 0:
            scores, errors = tree.vectors[level] @ vectors.T, np.zeros((1, len(vectors)))
            exact = np.ones(scores.shape, bool)
        else:
            above = place[tree.parents[level]]
            scores, errors = scores[above], errors[above] + (tree.edges[level, None] * norms) * (1 + 1e-9)
            exact = (scores + errors >= low[level, None]) & (scores - errors <= high[level, None])
            dense = exact.mean(axis=1) > DENSE
            exact[dense] = True
            scores[dense] = tree.vectors[level[dense]] @ vectors.T
            for at in np.flatnonzero(~dense & exact.any(axis=1)):
                scores[at, exact[at]] = vectors[exact[at]] @ tree.vectors[level[at]]
            errors[exact] = 0
        place[level] = np.arange(len(level))
        yield level, scores, exact


class Best:
    """The best rows found so far for each of a number of searches: highest score, then smallest id."""

    def __init__(self, searches: int, size: int, dtype: np.dtype):
        self.size = size
        self.found = [np.zeros((3, 0), np.int64)] * searches
        self.least = np.full(searches, -np.inf, dtype)

    def add(self, search: int, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        all_ = np.concatenate([self.found[search], np.stack([scores.astype(np.int64), ids, rows])], axis=1)
        kept = all_[:, np.lexsort((all_[2], all_[1], -all_[0]))[:self.size]]
        self.found[search] = kept
        if kept.shape[1] == self.size:
            self.least[search] = kept[0, -1]


def search_rows(vectors: DataFrame, trees: list[Tree], windows: list[np.ndarray] | None, size: int) -> DataFrame:
    """The best rows of ``vectors`` for every anchor of ``trees``, as FOUND, per task.

    Without ``windows``, these are other rows of the anchor's label. With them, they are rows of
    other labels, once for every range of scores: an array (anchor, range, lowest and highest).
    """
    shared = vectors.sparkSession.sparkContext.broadcast((trees, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, windows = shared.value
        ranges = windows or [np.broadcast_to([-np.inf, np.inf], (len(t.rows), 1, 2)) for t in trees]
        bests = [Best(r.shape[0] * r.shape[1], size, trees[0].vectors.dtype) for r in ranges]
        for batch in (b.slice(at, COMPARED_ROWS) for b in batches for at in range(0, len(b), COMPARED_ROWS)):
            rows, ids, labels = (batch[name].to_numpy() for name in ("row", "vec_id", "label"))
            compared = batch["vector"].flatten().to_numpy().reshape(len(batch), -1).astype(trees[0].vectors.dtype)
            for tree, wanted, best in zip(trees, ranges, bests):
                shape = wanted.shape[:2]
                lowest = np.maximum(wanted[:, :, 0], best.least.reshape(shape))
                low, high = lowest.min(axis=1), wanted[:, :, 1].max(axis=1)
                for level, scores, exact in bounded_scores(tree, compared, low, high):
                    fits = exact & (scores >= low[level, None]) & (scores <= high[level, None])
                    fits &= (labels == tree.labels[level, None]) == (windows is None)
                    for at in np.flatnonzero(fits.any(axis=1)):
                        anchor, near = level[at], np.flatnonzero(fits[at])
                        near = near[rows[near] != tree.rows[anchor]]
                        for number in range(shape[1]):
                            score = scores[at, near]
                            kept = near[(score >= lowest[anchor, number]) & (score <= wanted[anchor, number, 1])]
                            if len(kept):
                                best.add(anchor * shape[1] + number, scores[at, kept], ids[kept], rows[kept])
        for tree, wanted, best in zip(trees, ranges, bests):
            sizes = [found.shape[1] for found in best.found]
            score, vec_id, row = np.concatenate(best.found, axis=1)
            anchors, numbers = np.repeat(tree.rows, wanted.shape[1]), np.tile(np.arange(wanted.shape[1]), len(tree.rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(anchors, sizes)), pa.array(np.repeat(numbers, sizes).astype(np.int32)),
                 *map(pa.array, (row, vec_id, score))], ["anchor", "positive", "row", "vec_id", "score"])

    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id", "row")
    return (vectors.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size))


def score_windows(trees: list[Tree], positives: pa.Table) -> list[np.ndarray]:
    """The ranges of scores of the negatives, per tree, anchor and positive; empty where one is missing."""
    scores = {}
    for anchor, rank, score in zip(*(positives[name].to_pylist() for name in ("anchor", "rank", "score"))):
        scores[anchor, rank] = score
    windows = []
    for tree in trees:
        window = np.full((len(tree.rows), POSITIVES, 2), [np.inf, -np.inf], tree.vectors.dtype)
        for at, row in enumerate(tree.rows.tolist()):
            for rank in range(POSITIVES):
                if (score := scores.get((row, rank + 1))) is not None:
                    window[at, rank] = -(-LOWEST * score // 100), HIGHEST * score // 100
        windows.append(window)
    return windows


def whole_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The rows of ``vectors`` that take part, each with its own ``row``, and components as integers."""
    finite = lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x)
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < LONGEST, F.floor(x.cast("double") * SCALE)).cast("double"))
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", finite), F.lit(False))
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, vectors.count() // TASK_ROWS)
    return (vectors.where(usable)
            .select(F.coalesce("vec_id", F.lit(NO_ID)).cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    whole.alias("vector"), is_anchor.alias("is_anchor"))
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
            .where(F.col("norm") < LONGEST).repartition(tasks)
            .withColumn("row", F.monotonically_increasing_id()))


def mine_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) where ``is_anchor`` holds.

    Components are multiplied by ``SCALE`` and rounded down; a score is an inner product of such
    vectors. An anchor's positives are the other rows of its label with the highest scores. Each of
    them gets the highest-scoring rows of other labels within ``LOWEST`` to ``HIGHEST`` percent of its
    own score. Ties go to smaller ids.

    Rows with a null label or vector, or a null or non-finite component, take no part, nor do vectors
    so long that their scores could pass 64 bits. Vectors are compared with others of the same number
    of components only. Rows with a repeated id count as rows of their own; a null id comes last in
    ties. An anchor without positives, and a positive without negatives, give no rows.
    """
    spark = vectors.sparkSession
    stored = saved(whole_vectors(vectors, F.coalesce(is_anchor, F.lit(False))), "whole_vectors")
    groups = (stored.groupBy(F.size("vector").alias("length"))
              .agg(F.count_if("is_anchor").alias("anchors"), F.max("norm").alias("norm")).where("anchors > 0"))
    path = new_run_dir(spark, "hard_negatives")
    spark.createDataFrame([], MINED).write.parquet(f"{path}/part=0")
    part = 0
    for length, anchors, norm in groups.orderBy("length").collect():
        alike = stored.where(F.size("vector") == length)
        passes = -(-anchors // PASS_ANCHORS)
        for turn in range(passes):
            part += 1
            chosen = alike.where("is_anchor").where(F.pmod(F.xxhash64("row"), F.lit(passes)) == turn)
            negatives_of(alike, chosen, norm).write.parquet(f"{path}/part={part}")
    id_ = lambda name: F.nullif(F.col(name), F.lit(NO_ID)).alias(name)
    return spark.read.schema(MINED).parquet(path).select(
        id_("anchor_id"), id_("positive_id"), "rank", id_("negative_id"), "positive_score", "negative_score")


def negatives_of(vectors: DataFrame, anchors: DataFrame, norm: float) -> DataFrame:
    """The hard negatives of ``anchors``, which are few enough for the driver and every task."""
    taken = anchors.orderBy("row").toArrow()
    rows, labels = taken["row"].to_numpy(), taken["label"].to_numpy()
    whole = taken["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    whole = whole.astype(np.float64 if norm * norm < EXACT else np.longdouble)
    blocks = [slice(at, at + TREE_ANCHORS) for at in range(0, len(rows), TREE_ANCHORS)]
    trees = [spanning_tree(rows[b], labels[b], whole[b]) for b in blocks]
    positives = saved(search_rows(vectors, trees, None, POSITIVES), "positives")
    negatives = search_rows(vectors, trees, score_windows(trees, positives.select("anchor", "rank", "score").toArrow()), NEGATIVES)
    found = positives.select("anchor", (F.col("rank") - 1).alias("positive"), F.col("vec_id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
    return (negatives.select("anchor", "positive", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(found, ["anchor", "positive"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
