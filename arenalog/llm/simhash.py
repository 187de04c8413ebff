"""Near-duplicate documents by SimHash fingerprints, matched through the middle.

Two fingerprints that differ in at most two bits have one in the middle that differs from
either in at most one bit. Every fingerprint therefore emits all its variants with up to one
bit flipped, and those that meet at a variant are close. An odd distance has no middle, so a
quarter of the bits is blanked for each set of variants: of three differing bits, some quarter
holds one or all, and what is left outside it meets in the middle.

Where fingerprints meet, their blanked bits decide whether they are close enough. These bits
are looked up with one bit (or, where nothing else differs, three bits) flipped, so a meeting
of many fingerprints costs time in proportion to their number, and links only as many as
connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arenalog.llm.components import connected_components, spanning_links
from arenalog.llm.storage import read_table, saved, utf8

SEED = 42
BITS = 64
QUARTER = BITS // 4
LOW_BITS = np.uint64(0x0101010101010101)
# Shingles hashed at once, to bound a task's memory on very long texts.
HASHES_AT_ONCE = 1 << 16


def bits_set(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, from the lowest bit."""
    # Eight counters share a 64-bit lane: sums of 255 ones still fit into a byte.
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[:len(hashes)] = hashes
    lanes = (padded[:, None] >> np.arange(8, dtype=np.uint64)) & LOW_BITS
    sums = lanes.reshape(-1, 255, 8).sum(axis=1, dtype=np.uint64)
    return sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64).T.reshape(BITS)


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is 1 if over half of the shingles' hashes have it; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    total = np.zeros(BITS, np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        part = words[at:at + HASHES_AT_ONCE + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if count > 1 else [b" ".join(words)]
        total += bits_set(np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64))
    return int(np.packbits(total * 2 > count, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(utf8(text))


def variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint's variants: a quarter blanked, and up to one other bit flipped."""
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    ball = []
    for quarter in range(4):
        outside = ((1 << BITS) - 1) ^ (((1 << QUARTER) - 1) << quarter * QUARTER)
        flips = [0, *(1 << b for b in range(BITS) if outside >> b & 1)]
        ball += [F.struct(F.lit(quarter).cast("byte").alias("quarter"), F.lit(signed(outside)).alias("outside"),
                          F.lit(signed(f)).alias("flip")) for f in flips]
    return (prints.select("print", F.explode(F.array(*ball)).alias("v"))
            .select("print", "v.quarter",
                    F.col("print").bitwiseXOR(F.col("v.flip")).bitwiseAND(F.col("v.outside")).alias("variant")))


def offsets(bits: int) -> np.ndarray:
    """All values of a quarter with so many bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(QUARTER), bits)], np.int64)


def links_at(variant: np.ndarray, quarter: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that meet at a variant; equal variants stand together."""
    if not len(prints):
        return prints, prints
    new = np.concatenate([[True], (variant[1:] != variant[:-1]) | (quarter[1:] != quarter[:-1])])
    meeting = np.cumsum(new) - 1
    shared = np.bincount(meeting)[meeting] > 1
    variant, quarter, prints, meeting = variant[shared], quarter[shared], prints[shared], meeting[shared]
    if not len(prints):
        return prints, prints
    shift = quarter.astype(np.int64) * QUARTER
    blanked = (prints >> shift) & ((1 << QUARTER) - 1)
    place = (meeting << QUARTER) | blanked
    # Nothing but up to one flipped bit each: at most two bits apart.
    places, first, at = np.unique(place, return_index=True, return_inverse=True)
    found = [(prints, prints[first][at])]
    unflipped = (prints & ~(((1 << QUARTER) - 1) << shift)) == variant
    whole = np.unique(place[unflipped])
    _, at, size = np.unique(whole >> QUARTER, return_inverse=True, return_counts=True)
    whole = whole[size[at] > 1]
    for source, flips in ((places, offsets(1)), (whole, offsets(3))):
        for flip in flips if len(source) else []:
            other = source ^ flip
            spot = np.minimum(np.searchsorted(source, other), len(source) - 1)
            hit = (source[spot] == other) & (source < other)
            if hit.any():
                print_of = lambda p: prints[first[np.searchsorted(places, p)]]
                found.append((print_of(source[hit]), print_of(other[hit])))
    return spanning_links(*(np.concatenate(side) for side in zip(*found)))


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of sorted variants, a batch at a time.

    The last variant of a batch may go on in the next one, so its rows wait for that.
    """
    waiting = None
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        if waiting is not None:
            rows = [np.concatenate(pair) for pair in zip(waiting, rows)]
        variant, quarter, _ = rows
        same = (variant == variant[-1]) & (quarter == quarter[-1]) if len(variant) else np.zeros(0, bool)
        waiting = [r[same] for r in rows]
        yield link_batch(*links_at(*(r[~same] for r in rows)))
    if waiting is not None:
        yield link_batch(*links_at(*waiting))


def link_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["left", "right"])


def row_key() -> Column:
    """Tells rows with the same doc_id but different texts apart."""
    return F.xxhash64("doc_id", "text")


def near_duplicates(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id, and the
    group's own number and the row's key, which also tell rows without a doc_id apart.

    Texts are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest doc_id that links reach. Texts without words, null ones
    included, have fingerprint zero and are linked like any other. Rows with a repeated
    doc_id each keep their row; a null doc_id is never the smallest unless all are null.
    """
    if max_distance != 3:
        raise ValueError("variants are laid out for a distance of 3 bits")
    marked = saved(docs.select("doc_id", row_key().alias("row_key"), simhash(F.col("text"), shingle).alias("print")),
                   "fingerprints")
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    met = (variants(prints).select("variant", "quarter", "print")
           .repartition("variant", "quarter").sortWithinPartitions("variant", "quarter"))
    links = met.mapInArrow(meetings, "left long, right long")
    roots = connected_components(links)
    member = (prints.join(roots, prints["print"] == roots["node"], "left")
              .select("print", "first_doc", F.coalesce("component", "print").alias("root")))
    smallest = member.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = saved(member.join(smallest, "root").select("print", "root", "component_id"), "classes")
    return (marked.join(classes, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id",
                    "root", "row_key"))


def keep_one_of_each(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the row with the smallest doc_id stays.

    A row without a doc_id stays only if its whole group has none. Equal rows count as one.
    """
    groups = near_duplicates(docs, shingle, max_distance)
    chosen = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
                                        .alias("row_key"))
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"), F.col("doc_id").alias("id"))
    return rows.join(chosen.select("row_key"), "row_key", "leftsemi").dropDuplicates(["row_key", "id"]).select("doc.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, max_distance=3)
