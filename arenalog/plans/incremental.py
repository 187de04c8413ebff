"""Incremental Silver maintenance: merge new Bronze rows and new profile snapshots into
stored tables instead of rebuilding them from all history.

Stored events are partitioned by landing date. A merge looks the batch's ids up in a scan
of four small columns (id and delivery order), appends the new ids to their landing
dates, and rewrites only the date partitions that hold a row the batch replaces (or that
receive rows), so an ordinary batch rewrites nothing that was already stored. A rewritten
partition gets one marker row, which readers skip: without it, a partition whose last row
was replaced would hold no new rows and so keep its old ones.

Profile history is split into hash buckets of the account; a batch reads and rewrites only
the buckets of the accounts it carries.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalog import schemas as S
from arenalog.operators.dedup import keep_first
from arenalog.operators.history import merge_scd2
from arenalog.plans.silver import DELIVERY_ORDER
from arenalog.sources.tables import BucketedStore, overwrite_partitions, write_counted

HISTORY_KEYS = ["account_id"]
HISTORY_TRACKED = ["nickname", "tier"]
HISTORY_TIE_BREAK = ["season", "tier", "nickname"]


def history_store(spark: SparkSession, path: str, buckets: int = 64) -> BucketedStore:
    return BucketedStore(spark, path, HISTORY_KEYS, buckets)


EVENT_PARTITION = "ingestion_date"
MARKER = "is_marker"


def write_events(events: DataFrame, path: str) -> int:
    """Store deduplicated events, partitioned by landing date."""
    return write_counted(events.select(*S.BRONZE_COLUMNS, F.lit(False).alias(MARKER)), path,
                         "overwrite", [EVENT_PARTITION])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(~F.col(MARKER)).select(*S.BRONZE_COLUMNS)


def merge_new_events(spark: SparkSession, path: str, batch: DataFrame, work_dir: str) -> int:
    """Merge newly landed Bronze rows into the stored deduplicated events.

    New ids are inserted; a stored row is replaced when the batch holds an earlier copy of
    its id; every other row stays, and only partitions that gain or lose a row are
    rewritten. Equals deduplication over all history. Returns the rows written.
    """
    order = list(DELIVERY_ORDER)
    first = keep_first(batch.select(*S.BRONZE_COLUMNS), ["event_id"], order, ["payload"])
    first = first.withColumn("_bo", F.struct(*order)).cache()
    stored_keys = (read_events(spark, path)
                        .select("event_id", F.struct(*order).alias("_so"),
                                F.col(EVENT_PARTITION).alias("_part")))
    matched = first.select("event_id", "_bo").join(
        stored_keys, first["event_id"].eqNullSafe(stored_keys["event_id"]), "inner"
    ).select(first["event_id"], "_bo", "_so", "_part")
    # Batch rows that lose to the stored copy drop out; the others compete or are new.
    losing = matched.filter(F.col("_bo") > F.col("_so")).select("event_id")
    contenders = first.join(losing, first["event_id"].eqNullSafe(losing["event_id"]),
                            "left_anti")
    touched = (matched.filter(F.col("_bo") <= F.col("_so")).select("_part")
               .unionByName(contenders.select(F.col(EVENT_PARTITION).alias("_part")))
               .distinct())
    parts = [r[0] for r in touched.collect()]
    markers = spark.createDataFrame([(part, True) for part in parts],
                                    f"{EVENT_PARTITION} date, {MARKER} boolean")
    in_parts = F.col(EVENT_PARTITION).isin([p for p in parts if p is not None])
    if None in parts:
        in_parts = in_parts | F.col(EVENT_PARTITION).isNull()
    kept = read_events(spark, path).filter(in_parts)
    merged = keep_first(kept.select(*S.BRONZE_COLUMNS)
                            .unionByName(contenders.select(*S.BRONZE_COLUMNS)),
                        ["event_id"], order, ["payload"])
    marked = merged.withColumn(MARKER, F.lit(False)).unionByName(markers, allowMissingColumns=True)
    written = overwrite_partitions(marked, path, [EVENT_PARTITION],
                                   posixpath.join(work_dir, "staging_events"))
    first.unpersist()
    return written - len(parts)


def merge_new_snapshots(store: BucketedStore, batch: DataFrame, work_dir: str) -> int:
    """Merge a batch of newer profile snapshots into the stored Type 2 history."""
    stored = store.touched(batch).select(*S.PROFILE_HISTORY.fieldNames())
    merged = merge_scd2(stored, batch, HISTORY_KEYS, "snapshot_date", HISTORY_TRACKED,
                        HISTORY_TIE_BREAK)
    return store.replace_buckets(merged, posixpath.join(work_dir, "staging_history"))
