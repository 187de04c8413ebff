"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are gathered in posting lists around cluster centres. One that lies between clusters
stands in the lists of several. The centres form a graph of near neighbours that every task
holds in memory and walks to find the lists next to a vector. A query looks into the lists with
the nearest centres. How many it takes depends on the table: a sample of the queries is compared
with every vector, and the lists are as many as hold nearly all neighbours found that way. The
nearest lists come first; from the others, only what beats their results is returned.

The vectors are first given one more component that makes them equally long: among those, the
largest inner product is the nearest. Scores come from the original vectors. Equal vectors are
searched once, and carry only as many of their ids as a result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalog.llm.storage import read_table, saved
from arenalog.llm.vectors import by_length, drawn_vectors, fit_centres, matrix, unit, usable

LIST_VECTORS = 200
MOST_LISTS = 1 << 14  # bounds the graph that every task holds
BLOCK_VECTORS = 4096  # a longer list is split into blocks of about this size
ROWS_AT_ONCE = 128

# A vector stands in up to so many lists, if their centres are at most so much further away.
COPIES = 4
COPY_RATIO = 1.25
# A query looks into at least so many lists, and into as many as it takes to find this share of
# the true neighbours of so many sampled queries.
FEWEST_LISTS = 8
FOUND_SHARE = 0.99
SAMPLED_QUERIES = 256


class CentreGraph:
    """Centres, each linked to its nearest ones, with entry points spread over all."""

    def __init__(self, centres: np.ndarray, degree: int = 12):
        self.centres = centres.astype(np.float32)
        degree = min(degree, len(centres))
        self.near = np.concatenate([np.argsort(-(self.centres[at:at + 1024] @ self.centres.T), axis=1)[:, :degree]
                                    for at in range(0, len(centres), 1024)])
        self.entries = np.unique(np.linspace(0, len(centres) - 1, 64).astype(np.int64))

    def walk(self, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centres found for each row, and their distances.

        Each round adds the neighbours of the best centres so far, until none is better.
        """
        rows, width = rows.astype(np.float32), min(width, len(self.centres))
        best = np.broadcast_to(self.entries, (len(rows), len(self.entries)))
        held = None
        while held is None or not np.array_equal(best, held):
            held = best
            reached = np.sort(np.concatenate([best, self.near[best].reshape(len(rows), -1)], axis=1), axis=1)
            similar = np.einsum("nd,nkd->nk", rows, self.centres[reached], optimize=True)
            similar[:, 1:][reached[:, 1:] == reached[:, :-1]] = -np.inf
            order = np.argsort(-similar, axis=1, kind="stable")[:, :width]
            best = np.take_along_axis(reached, order, axis=1)
            similar = np.take_along_axis(similar, order, axis=1)
        return best, np.sqrt(np.maximum(2 - 2 * similar, 0))


def level(rows: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose order by nearness to a query is that of the rows' inner products."""
    rest = np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(axis=1, keepdims=True), 0))
    return np.concatenate([rows, rest], axis=1) / longest


def posting_lists(vectors: DataFrame, graph: CentreGraph, longest: float) -> DataFrame:
    """``vectors`` (node, vector, ...) repeated for each list that they stand in, as column ``list``."""
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                lists, distance = shared.value.walk(level(matrix(part.column("vector")), longest), COPIES)
                close = (distance <= COPY_RATIO * distance[:, :1]) | (np.arange(lists.shape[1]) < 1)
                row, rank = np.nonzero(close & np.isfinite(distance))
                yield part.take(pa.array(row)).append_column("list", pa.array(lists[row, rank].astype(np.int32)))

    schema = ", ".join(f"{c} {kind}" for c, kind in vectors.dtypes)
    return vectors.mapInArrow(place, f"{schema}, list int")


def lists_by_nearness(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each query, all lists from the nearest centre to the furthest."""
    return np.argsort(-(np.pad(unit(queries), ((0, 0), (0, 1))) @ centres.T), axis=1, kind="stable")


def searched_lists(queries: DataFrame, centres: np.ndarray, skipped: int, count: int) -> DataFrame:
    """``queries`` (node, vector, least) repeated for each of their ``count`` nearest lists but the
    ``skipped`` first ones, as column ``list``."""
    shared = queries.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                lists = lists_by_nearness(matrix(part.column("vector")), shared.value)[:, skipped:count]
                row = np.repeat(np.arange(len(lists)), lists.shape[1])
                yield part.take(pa.array(row)).append_column("list", pa.array(lists.ravel().astype(np.int32)))

    return queries.mapInArrow(place, "node long, vector array<float>, least double, list int")


def true_neighbours(distinct: DataFrame, node: np.ndarray, queries: np.ndarray, count: int) -> DataFrame:
    """The ``count`` best vectors of ``distinct`` for each query, as (query, near); every one is compared.

    ``query`` is the place in ``queries``, and ``node`` holds the queries' own vectors, which don't count.
    """
    shared = distinct.sparkSession.sparkContext.broadcast((node, queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows = shared.value
        near, score = np.zeros((len(rows), 0), np.int64), np.zeros((len(rows), 0))
        for batch in batches:
            held = batch.column("node").to_numpy()
            found = rows @ matrix(batch.column("vector")).T
            found[own[:, None] == held] = -np.inf
            near = np.concatenate([near, np.broadcast_to(held, found.shape)], axis=1)
            score = np.concatenate([score, found], axis=1)
            best = np.argsort(-score, axis=1, kind="stable")[:, :count]
            near, score = np.take_along_axis(near, best, axis=1), np.take_along_axis(score, best, axis=1)
        query, place = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(near[query, place]), pa.array(score[query, place])],
                                         ["query", "near", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    return (distinct.select("node", "vector").mapInArrow(compare, "query long, near long, score double")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= count).select("query", "near"))


def lists_needed(queries: DataFrame, distinct: DataFrame, held: DataFrame, centres: np.ndarray, count: int) -> int:
    """In how many lists a query has to look, measured on a sample of ``queries`` (node, vector)."""
    drawn = queries.orderBy(F.xxhash64("vector"), "node").limit(SAMPLED_QUERIES).toArrow()
    if len(centres) <= FEWEST_LISTS or not len(drawn):
        return FEWEST_LISTS
    rows = matrix(drawn.column("vector"))
    # The place of every list in each query's order.
    turn = np.argsort(lists_by_nearness(rows, centres), axis=1)
    pairs = (true_neighbours(distinct, drawn.column("node").to_numpy(), rows, count)
             .join(held.select(F.col("node").alias("near"), "list"), "near")
             .groupBy("query", "near").agg(F.collect_list("list").alias("lists")).collect())
    needed = np.sort([turn[r["query"], r["lists"]].min() + 1 for r in pairs])
    return max(FEWEST_LISTS, int(needed[int(np.ceil(FOUND_SHARE * len(needed))) - 1]))


def best_in_list(count: int):
    """For a block of a list: each query's ``count`` best vectors, smaller ids first among equals.

    Vectors that score below the query's ``least`` are left out.
    """
    def search(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        asked = rows.column("asked").to_numpy()
        vectors, node, first = (matrix(rows.column("vector")), rows.column("node").to_numpy(), rows.column("first").to_numpy())
        floor = rows.column("least").to_numpy(zero_copy_only=False)
        queries, held = np.flatnonzero(asked), np.flatnonzero(~asked)
        found = []
        for at in range(0, len(queries) if len(held) else 0, ROWS_AT_ONCE):
            part = queries[at:at + ROWS_AT_ONCE]
            scores = vectors[part] @ vectors[held].T
            enough = min(count, len(held))
            least = np.maximum(np.partition(scores, len(held) - enough, axis=1)[:, len(held) - enough], floor[part])
            for query, score, limit in zip(part, scores, least):
                good = np.flatnonzero(score >= limit)
                good = good[np.lexsort((first[held[good]], -score[good]))[:enough]]
                found.append((np.full(len(good), node[query]), held[good], score[good]))
        query, near, score = (map(np.concatenate, zip(*found)) if found
                              else (node[:0], np.zeros(0, np.int64), np.zeros(0)))
        return pa.table({"query": query, "near": node[near], "first": first[near].astype(np.int64), "score": score})

    return search


def search_lists(held: DataFrame, blocks: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """The best vectors of the lists that each query of ``wanted`` looks into, as (query, near, first, score)."""
    columns = ["list", "block", "node", "vector", "first", "least"]
    none = lambda kind: F.lit(None).cast(kind)
    dealt = (held.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("least", none("double")).select(*columns, F.lit(False).alias("asked"))
             .union(wanted.withColumn("first", none("long")).join(blocks, "list")
                    .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select(*columns, F.lit(True))))
    return (dealt.groupBy("list", "block").applyInArrow(best_in_list(count), "query long, near long, first long, score double")
            .groupBy("query", "near", "first").agg(F.max("score").alias("score")))


def search_vectors(vectors: DataFrame, asked, count: int) -> DataFrame:
    """The ``count`` nearest rows found for each row of ``vectors`` (vec_id, embedding) that
    ``asked`` holds for, as query_id, rank, vec_id and score; ties go to the smaller vec_id.

    A row is no neighbour of its own, nor of vectors of another length. Vectors that are null, zero,
    or hold null or non-finite components take no part, and neither do rows without a vec_id. With
    fewer candidates, all of them are returned.
    """
    return by_length(vectors, lambda alike: search_alike(alike, asked, count))


def search_alike(vectors: DataFrame, asked, count: int) -> DataFrame:
    """``search_vectors`` for vectors whose usable ones have one length."""
    rows = vectors.where("vec_id is not null").select(
        "vec_id", F.col("embedding").cast("array<float>").alias("vector"), asked.alias("asked")).where(usable(F.col("vector")))
    # No result holds more than count ids of one vector, and one of them may be the query's own.
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    ids = (rows.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= count + 1)
           .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    distinct = saved(ids.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    queries = saved(rows.where("asked").select("vec_id", "vector").join(distinct.select("vector", "node"), "vector")
                    .select(F.col("vec_id").alias("query_id"), "node", "vector"), "query_vectors")
    drawn = drawn_vectors(distinct)
    if not len(drawn):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = float(np.sqrt(distinct.agg(F.max(square)).first()[0])) * (1 + 1e-12)
    lists = min(MOST_LISTS, max(1, distinct.count() // LIST_VECTORS))
    graph = CentreGraph(fit_centres(level(drawn, longest), lists))

    held = saved(posting_lists(distinct.select("node", "vector", F.col("ids")[0].alias("first")), graph, longest),
                 "posting_lists")
    blocks = held.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    searched = queries.select("node", "vector").dropDuplicates(["node"])
    lists = lists_needed(searched, distinct, held, graph.centres, count)
    everything = searched.withColumn("least", F.lit(float("-inf")))
    found = saved(search_lists(held, blocks, searched_lists(everything, graph.centres, 0, FEWEST_LISTS), count + 1),
                  "near_lists")
    if lists > FEWEST_LISTS:
        by_score = Window.partitionBy("query").orderBy(F.desc("score"))
        # Products of the same vectors can differ in their last digits.
        least = (found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == count + 1)
                 .select(F.col("query").alias("node"), (F.col("score") - F.abs("score") * 1e-9).alias("least")))
        further = searched.join(least, "node", "left").select(
            "node", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
        found = (found.union(search_lists(held, blocks, searched_lists(further, graph.centres, FEWEST_LISTS, lists), count + 1))
                 .groupBy("query", "near", "first").agg(F.max("score").alias("score")))
    # A vector among the best is there with its smallest id, so further vectors can't matter.
    best_vectors = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = (found.withColumn("place", F.row_number().over(best_vectors)).where(F.col("place") <= count + 1).drop("place")
            .join(distinct.select(F.col("node").alias("near"), F.explode("ids").alias("vec_id")), "near")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1))
    # The query's own row takes at most one place; those behind it move up.
    own = F.max(F.when(F.col("vec_id") == F.col("query_id"), F.col("place"))).over(Window.partitionBy("query_id"))
    return (queries.select("query_id", F.col("node").alias("query")).join(saved(near, "nearest"), "query")
            .withColumn("own", F.coalesce(own, F.lit(count + 2))).where("vec_id != query_id")
            .withColumn("rank", (F.col("place") - (F.col("place") > F.col("own")).cast("int")).cast("int"))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)
