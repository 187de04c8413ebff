"""Cut documents, in order of their ids, into shards of nearly equal size in bytes.

Every document has a place in one sequence of bytes, which is cut at equal distances. Its place
is the sum of all sizes before it. No task adds up the whole sequence: documents are sorted into
ranges of ids, the totals of the ranges are summed first, and each range then sums its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalog.llm.storage import read_table, saved, utf8

SHARDS = 24
# What a document takes beside its text, in bytes.
ROW_BYTES = 8
# A range of ids holds about so many documents.
RANGE_ROWS = 500_000


def text_bytes(text: Column) -> Column:
    """Size of a document in bytes; a null text takes none."""
    return F.octet_length(utf8(text)).cast("long") + ROW_BYTES


def shard_places(rows: DataFrame, count: int) -> DataFrame:
    """Shard and slot (both from 0) of every row of ``rows`` (row, doc_id, size, ...).

    ``rows`` must be a stored table, and its ``row`` unique. Rows follow each other by doc_id, null
    first, then by their other columns. A row belongs to the shard that holds the middle of its
    bytes, so a shard misses its target by at most one document. All columns of ``rows`` stay.
    """
    order = ["doc_id", *(c for c in rows.columns if c not in ("doc_id", "row")), "row"]
    ranges = max(1, rows.count() // RANGE_ROWS)
    place = F.monotonically_increasing_id()  # the number of the range, times 2^33, and the row in it
    ordered = saved(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                    .withColumn("place", place), "ordered_documents")
    number = F.shiftright("place", 33)
    totals = ordered.groupBy(number.alias("range")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier, everything = Window.orderBy("range"), Window.partitionBy()
    starts = totals.select("range", (F.sum("bytes").over(earlier) - F.col("bytes")).alias("bytes_before"),
                           (F.sum("rows").over(earlier) - F.col("rows")).alias("rows_before"),
                           F.sum("bytes").over(everything).alias("all_bytes"))
    within = Window.partitionBy("range").orderBy("place")
    middle = F.col("bytes_before") + F.col("within") - F.col("size") / 2
    placed = saved(ordered.withColumn("range", number).withColumn("within", F.sum("size").over(within))
                   .join(starts, "range")
                   .withColumn("shard", F.least(F.floor(middle * count / F.col("all_bytes")), F.lit(count - 1)).cast("int"))
                   .withColumn("number", F.col("rows_before") + F.col("place").bitwiseAND((1 << 33) - 1))
                   .select(*rows.columns, "shard", "number"), "placed_documents")
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(firsts, "shard").select(*rows.columns, "shard", (F.col("number") - F.col("first")).alias("slot"))


def shard_documents(docs: DataFrame, count: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, size in bytes, CRC-32 of the text, shard
    and slot in the shard.

    Null and empty texts have no bytes and a CRC-32 of 0. Rows with a repeated doc_id are placed one
    by one. With fewer documents than shards, some shards stay empty.
    """
    rows = saved(docs.select("doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(utf8(F.col("text"))).alias("text_crc32"))
                 .withColumn("row", F.monotonically_increasing_id()), "sized_documents")
    return shard_places(rows, count).drop("row")


def write_shards(docs: DataFrame, path: str, count: int = SHARDS) -> None:
    """Write ``docs`` to ``path`` as Parquet, one folder ``shard=N`` per shard, in order of slots.

    All columns stay beside the new ``slot``; columns of ``docs`` called shard or slot are left out.
    The files of a shard are written by several tasks, each taking a run of slots.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = saved(docs.select(F.struct(*columns).alias("doc"), "doc_id", text_bytes(F.col("text")).alias("size"))
                 .withColumn("row", F.monotonically_increasing_id()), "stored_documents")
    places = shard_places(rows.select("row", "doc_id", "size"), count).select("row", "shard", "slot")
    (rows.select("row", "doc").join(places.hint("merge"), "row").select("doc.*", "shard", "slot")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal size in bytes.

    ``law`` names what the shards have in common, their bytes. One shard more would move documents
    between all shards, so ``grown_shard`` is null.
    """
    return shard_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
