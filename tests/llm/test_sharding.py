"""Shards against running sums in plain Python, on rows made up for the tests."""

import zlib
from itertools import accumulate

import pytest

from arenalog.llm import sharding

# The extra columns have names that the operator uses for results.
SCHEMA = "doc_id long, text string, row string, size int, shard int"


def made_up_rows():
    texts = [None, "", "é" * 40, "a", "long text " * 900, *(f"text {i} " * (i % 13) for i in range(400))]
    rows = [(i, text, "x", 1, 2) for i, text in enumerate(texts)]
    return rows + [(7, "copy", "x", 1, 2)] * 150 + [(None, "no id", "x", 1, 2)]


def expected(rows, count):
    encoded = sorted(((-1 if r[0] is None else r[0]), len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode()))
                     for r in rows)
    ends = list(accumulate(size for _, size, _ in encoded))
    found, slots = [], [0] * count
    for (doc_id, size, crc), end in zip(encoded, ends):
        shard = min(count - 1, int((end - size / 2) * count / ends[-1]))
        found.append((doc_id, size, crc, shard, slots[shard]))
        slots[shard] += 1
    return found


@pytest.mark.parametrize("range_rows", [40, 500_000])
def test_shards_follow_the_sums_of_bytes(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    rows = made_up_rows()
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), 6).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], *r[1:]) for r in found) == sorted(expected(rows, 6))


def test_few_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1, 2), (2, None, "x", 1, 2)], SCHEMA)
    assert [(r["doc_id"], r["slot"]) for r in sharding.shard_documents(docs, 24).orderBy("doc_id").collect()] == [(1, 0), (2, 0)]
    assert sharding.shard_documents(docs.limit(0), 24).count() == 0


def test_written_shards_hold_every_document_in_order(spark, tmp_path):
    rows = made_up_rows()
    path = str(tmp_path / "shards")
    sharding.write_shards(spark.createDataFrame(rows, SCHEMA), path, 6)
    found = spark.read.parquet(path)
    assert found.columns == ["doc_id", "text", "row", "size", "slot", "shard"]
    assert sorted(((r["doc_id"] or -1), r["text"] or "") for r in found.collect()) == \
        sorted(((r[0] or -1), r[1] or "") for r in rows)
    by_shard = {n: sorted(r["slot"] for r in found.where(f"shard = {n}").collect()) for n in range(6)}
    assert all(slots == list(range(len(slots))) and slots for slots in by_shard.values())
