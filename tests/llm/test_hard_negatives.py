"""Mined negatives against scores in plain numpy integers, on rows made up for the tests."""

import math

import numpy as np
import pytest
import pyspark.sql.functions as F

from arenalog.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score int"


def made_up_rows(clustered):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 12)) if clustered else np.zeros((1, 12))
    vectors = (centres[rng.integers(len(centres), size=500)] + rng.normal(scale=0.05 if clustered else 1, size=(500, 12)))
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    rows += [(600 + i, rows[20][1], i % 2) for i in range(30)]  # copies, which tie
    odd = [(None, rows[20][1], 1), (700, None, 1), (710, [math.nan] * 12, 1), (720, [None] * 12, 1), (730, rows[1][1], None),
           (740, [1.0, 2.0], 1), (750, [1.5, 2.0], 1), (760, [0.5, 1.0], 2), (770, [3e38] * 12, 1), (780, [], 1)]
    return rows + odd


def plain_negatives(rows):
    whole = [(10**9 if i is None else i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and abs(x) < 1e30 for x in v)]
    found = []
    for anchor, vector, label in whole:
        if anchor % 10 or anchor == 10**9:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in whole
                        if i != anchor and len(v) == len(vector))
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            found += [(anchor, positive_id, n + 1, i, -positive, -score) for n, (score, i, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("clustered", [True, False])
def test_negatives_of_every_anchor(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 16)
    monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "COMPARED_ROWS", 64)
    rows = made_up_rows(clustered)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(10**9 if x is None else x for x in r) for r in found) == plain_negatives(rows)


def test_bounds_leave_out_scores_that_are_not_needed():
    rng = np.random.default_rng(12)
    near = np.rint(rng.normal(size=(8, 16)) * 2 + 1000)
    tree = hard_negatives.spanning_tree(np.arange(8), np.zeros(8, int), near)
    vectors = np.rint(rng.normal(size=(400, 16)) * 100)
    true, computed = near @ vectors.T, 0
    least = np.sort(true, axis=1)[:, -5]
    for level, scores, exact in hard_negatives.bounded_scores(tree, vectors, least, np.full(8, np.inf)):
        assert (scores[exact] == true[level][exact]).all()
        assert exact[true[level] >= least[level, None]].all()
        computed += exact.sum()
    assert computed < 0.5 * true.size


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(table, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "x", 1)], SCHEMA)
    assert hard_negatives.mine_negatives(one, F.lit(True)).count() == 0
