"""Live views kept current while envelopes stream in.

Results are written by ``foreachBatch`` into per-batch folders (``batch_id=N``) that a
retry of the same batch overwrites, so a restarted query never doubles a result; readers
take the latest row per key across batches. Stateful operators keep their state in the
checkpoint (use the RocksDB state store provider for large state).
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalog import schemas as S
from arenalog.functions import iso_instant
from arenalog.operators.dedup import keep_first, keep_last, order_struct
from arenalog.plans.silver import DELIVERY_ORDER, typed_facts
from arenalog.sources.tables import only_if_missing
from arenalog.streaming.ingest import drain


class Changelog:
    """Per-batch result folders under one path, resolved to the latest row per key."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(posixpath.join(self.path, f"batch_id={batch_id}"))

    def latest(self, spark: SparkSession, schema) -> DataFrame:
        try:
            df = spark.read.parquet(self.path)
        except AnalysisException as error:
            only_if_missing(error)
            return spark.createDataFrame([], schema)
        return keep_last(df, self.keys, ["batch_id"]).drop("batch_id")

    def all(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def last_batch_before(self, spark: SparkSession, batch_id: int):
        """The newest batch id below ``batch_id`` that wrote rows here, or None."""
        try:
            older = spark.read.parquet(self.path).filter(F.col("batch_id") < batch_id)
            return older.agg(F.max("batch_id")).first()[0]
        except AnalysisException as error:
            only_if_missing(error)
            return None

    def batch(self, spark: SparkSession, batch_id, schema) -> DataFrame:
        """The rows written by batch ``batch_id`` (empty when it wrote none)."""
        if batch_id is None:
            return spark.createDataFrame([], schema)
        try:
            rows = spark.read.parquet(self.path).filter(F.col("batch_id") == batch_id)
            return rows.drop("batch_id")
        except AnalysisException as error:
            only_if_missing(error)
            return spark.createDataFrame([], schema)

    def previous(self, spark: SparkSession, batch_id: int, schema) -> DataFrame:
        """The rows of the newest earlier batch that wrote any. For snapshots that can be
        empty, look the batch up in a table that always gets a row and use :meth:`batch`."""
        return self.batch(spark, self.last_batch_before(spark, batch_id), schema)


def _run(df: DataFrame, checkpoint: str, mode: str, batch_fn) -> int:
    query = (df.writeStream.outputMode(mode)
               .option("checkpointLocation", checkpoint)
               .foreachBatch(batch_fn)
               .trigger(availableNow=True)
               .start())
    return drain(query)


# Exactly-once event ids ---------------------------------------------------------------

def first_delivery(stream: DataFrame) -> DataFrame:
    """Per event id, its earliest delivery so far and when the id was first seen.

    A streaming aggregate in update mode: the state holds one row per event id (the
    copy smallest by delivery order) and is kept in the checkpoint's state store. Each
    micro-batch's rows carry the batch timestamp, so an output row whose first-seen time
    equals its last-seen time is an id this batch met for the first time.
    """
    envelopes = stream.select(*S.BRONZE_COLUMNS)
    # Same order as the batch dedup; the payload enters it only as a hash, so the state
    # does not hold the payload twice.
    order = order_struct(envelopes, list(DELIVERY_ORDER), ["event_id"], ["payload"])
    carried = [c for c in S.BRONZE_COLUMNS if c != "event_id"]
    return (envelopes
                  .withColumn("_batch_time", F.current_timestamp())
                  .groupBy("event_id")
                  .agg(F.min_by(F.struct(*carried), order).alias("_kept"),
                       F.min("_batch_time").alias("_first_seen"),
                       F.max("_batch_time").alias("_last_seen")))


def new_first_deliveries(updates: DataFrame) -> DataFrame:
    """Rows of a :func:`first_delivery` batch for ids seen for the first time."""
    carried = [c for c in S.BRONZE_COLUMNS if c != "event_id"]
    return (updates.filter(F.col("_first_seen") == F.col("_last_seen"))
                   .select("event_id", *[F.col(f"_kept.{c}").alias(c) for c in carried]))


# The columns that identify a landed copy; the rest of the envelope enters as a hash.
_COORDS = ["kafka_timestamp", "kafka_partition", "kafka_offset", "ingestion_date",
           "event_type", "match_id", "event_time"]


def _content_hash() -> Column:
    return F.xxhash64("payload")


def first_delivery_keys(stream: DataFrame) -> DataFrame:
    """Like :func:`first_delivery`, but the state keeps only the winning copy's landing
    coordinates and a hash of its payload (about a third of an envelope), not the copy.

    The ordering is the batch dedup's: delivery order, then the short envelope fields,
    then the payload hash.
    """
    envelopes = stream.select(*S.BRONZE_COLUMNS)
    key = F.struct(*[F.col(c) for c in _COORDS], _content_hash().alias("payload_hash"))
    return (envelopes.withColumn("_batch_time", F.current_timestamp())
                     .groupBy("event_id")
                     .agg(F.min(key).alias("_best"),
                          F.min("_batch_time").alias("_first_seen"),
                          F.max("_batch_time").alias("_last_seen")))


def fetch_first_deliveries(updates: DataFrame, bronze: DataFrame) -> DataFrame:
    """Full envelopes of the ids a :func:`first_delivery_keys` batch saw first, re-read
    from the Bronze table by their landing coordinates.

    Only the landing dates of those ids are scanned (partition pruning on a Bronze table
    partitioned by landing date), so the cost follows the batch, not the history.
    """
    new = (updates.filter(F.col("_first_seen") == F.col("_last_seen"))
                  .select(F.col("event_id").alias("_id"),
                          *[F.col(f"_best.{c}").alias(f"_{c}") for c in _COORDS],
                          F.col("_best.payload_hash").alias("_h")))
    dates = [r[0] for r in new.select("_ingestion_date").distinct().collect()]
    landed = bronze.select(*S.BRONZE_COLUMNS).filter(F.col("ingestion_date").isin(dates))
    match = F.col("event_id").eqNullSafe(F.col("_id")) & (_content_hash() == F.col("_h"))
    for c in _COORDS:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    # A copy landed twice under the same coordinates is the same row; keep one.
    return (landed.join(new, match, "inner").select(*S.BRONZE_COLUMNS)
                  .dropDuplicates(["event_id"]))


def land_first_deliveries(stream: DataFrame, out_path: str, checkpoint: str,
                          transform=None, bronze: DataFrame | None = None) -> int:
    """Write every event id once, from its first delivery, into per-batch folders.

    ``transform`` (for example a payload parse) is applied to each batch's new rows. A
    retried batch overwrites its own folder, so no row is ever written twice. With
    ``bronze`` (the static Bronze table the stream reads), the state keeps only landing
    coordinates and the rows are fetched back from Bronze; without it the state keeps
    the winning envelope itself.
    """
    def on_batch(updates: DataFrame, batch_id: int) -> None:
        if bronze is None:
            rows = new_first_deliveries(updates)
        else:
            rows = fetch_first_deliveries(updates, bronze)
        if transform is not None:
            rows = transform(rows)
        rows.write.mode("overwrite").parquet(posixpath.join(out_path, f"batch_id={batch_id}"))

    aggregate = first_delivery(stream) if bronze is None else first_delivery_keys(stream)
    return _run(aggregate, checkpoint, "update", on_batch)


def stream_silver_kills(stream: DataFrame, out_path: str, checkpoint: str,
                        bronze: DataFrame | None = None) -> int:
    """Append the kill facts of first deliveries to the kills table."""
    return land_first_deliveries(stream, out_path, checkpoint,
                                 lambda rows: typed_facts(rows, S.PLAYER_KILL), bronze)


def stream_first_deliveries(stream: DataFrame, out_path: str, checkpoint: str,
                            bronze: DataFrame | None = None) -> int:
    """Land first deliveries as a deduplicated event table that later streams can read."""
    return land_first_deliveries(stream, out_path, checkpoint, bronze=bronze)


def read_kept_events(spark: SparkSession, out_path: str) -> DataFrame:
    """What :func:`dedup_within_days` has kept, with its batch and broker date; at first no rows."""
    schema = StructType([*S.BRONZE.fields]).add("batch_id", "long").add("broker_date", "date")
    try:
        return spark.read.schema(schema).parquet(out_path)
    except AnalysisException as error:
        only_if_missing(error)
        return spark.createDataFrame([], schema)


def dedup_within_days(stream: DataFrame, out_path: str, checkpoint: str, days: int = 1) -> int:
    """Drop redeliveries whose broker time is within ``days`` of a copy already kept.

    A batch is compared with the kept rows of its own broker dates and ``days`` around them, so
    the work per batch doesn't grow with the history, and no state is held in memory. Rows that
    arrive late are compared with their own dates: a first copy is kept however late it comes.
    Copies further apart pass again; exact whole-history dedup stays the Silver batch job. Of rows
    without an event id, one per batch is kept.
    """
    broker_date = F.to_date("kafka_timestamp")

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        near = F.explode(F.sequence(F.date_sub(broker_date, days), F.date_add(broker_date, days)))
        dates = [row[0] for row in rows.select(near.alias("date")).distinct().collect()]
        kept = (read_kept_events(rows.sparkSession, out_path)
                .where((F.col("batch_id") < batch_id) & F.col("broker_date").isin(dates))
                .select(F.col("event_id").alias("kept_id"), F.col("kafka_timestamp").alias("kept_at")))
        apart = F.abs(F.unix_micros("kafka_timestamp") - F.unix_micros("kept_at"))
        first = keep_first(rows.select(*S.BRONZE_COLUMNS), ["event_id"], list(DELIVERY_ORDER), hashed=["payload"])
        new = first.join(kept, (F.col("event_id") == F.col("kept_id")) & (apart <= days * 86_400_000_000), "left_anti")
        (new.withColumn("broker_date", broker_date).write.mode("overwrite").partitionBy("broker_date")
            .parquet(posixpath.join(out_path, f"batch_id={batch_id}")))

    return _run(stream, checkpoint, "append", on_batch)


# Running counts -----------------------------------------------------------------------

KILLS_PER_MINUTE = "match_id string, minute timestamp, kills bigint"


def kills_per_minute(stream: DataFrame, log: Changelog, checkpoint: str) -> int:
    """Running kill count per (match, event-time minute); every row counts, late ones too.

    Update mode emits only the keys a batch touched; the changelog keeps the newest count.
    """
    t = iso_instant("event_time")
    counts = (stream.filter((F.col("event_type") == S.PLAYER_KILL) &
                            F.col("match_id").isNotNull())
                    .select("match_id", F.date_trunc("minute", t).alias("minute"))
                    .filter(F.col("minute").isNotNull())
                    .groupBy("match_id", "minute")
                    .agg(F.count(F.lit(1)).alias("kills")))
    return _run(counts, checkpoint, "update", log.write)


MATCH_STATUS = "match_id string, status string, start_time timestamp, end_time timestamp"
_BOUNDS = ("match_id string, start_time timestamp, end_time timestamp, "
           "last_seen timestamp")


def match_bounds(stream: DataFrame) -> DataFrame:
    """Per match: earliest start, latest end, and the latest instant of its start/end rows."""
    t = iso_instant("event_time")
    used = (stream.filter(F.col("event_type").isin(S.MATCH_START, S.MATCH_END) &
                          F.col("match_id").isNotNull())
                  .select("match_id", "event_type", t.alias("t"))
                  .filter(F.col("t").isNotNull()))
    return used.groupBy("match_id").agg(
        F.min(F.when(F.col("event_type") == S.MATCH_START, F.col("t"))).alias("start_time"),
        F.max(F.when(F.col("event_type") == S.MATCH_END, F.col("t"))).alias("end_time"),
        F.max("t").alias("last_seen"))


def status_of(bounds: DataFrame, now, timeout_seconds: int) -> DataFrame:
    """complete / end_only / lost / open, given the stream's latest instant ``now``."""
    lost = (F.unix_micros(now) - F.unix_micros(F.col("start_time"))
            >= F.lit(timeout_seconds * 1_000_000))
    status = (F.when(F.col("start_time").isNotNull() & F.col("end_time").isNotNull(), "complete")
               .when(F.col("start_time").isNull(), "end_only")
               .when(lost, "lost").otherwise("open"))
    return bounds.select("match_id", status.alias("status"), "start_time", "end_time")


_PENDING = "match_id string, start_time timestamp, alerted boolean"


def match_status(stream: DataFrame, log: Changelog, alerts: Changelog, checkpoint: str,
                 timeout_seconds: int = 7200, retention_seconds: int = 7 * 86400) -> int:
    """Track start and end per match; after every batch, raise one 'lost' alert for each
    match whose timeout passed without an end.

    The per-match bounds are a streaming aggregate in update mode, appended to ``log``.
    The alert check never rescans that history: a small table of pending matches (started,
    not ended) is carried from batch to batch, together with the stream's latest instant.
    Alerted matches stay pending for ``retention_seconds`` so a late copy of their start
    does not raise a second alert; an end removes a match from the pending table.
    """
    spark = stream.sparkSession
    root = posixpath.dirname(alerts.path.rstrip("/"))
    pending = Changelog(posixpath.join(root, "pending"), ["match_id"])
    clock = Changelog(posixpath.join(root, "clock"), [])
    limit = F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS")
    keep = F.expr(f"INTERVAL {int(retention_seconds)} SECONDS")

    def on_batch(updated: DataFrame, batch_id: int) -> None:
        log.write(updated, batch_id)
        updated = updated.cache()
        # The clock gets one row from every batch, so it names the previous batch even when
        # that batch left no pending match.
        last = clock.last_batch_before(spark, batch_id)
        seen = [clock.batch(spark, last, "now timestamp").agg(F.max("now")).first()[0],
                updated.agg(F.max("last_seen")).first()[0]]
        now = max((t for t in seen if t is not None), default=None)
        clock.write(spark.createDataFrame([(now,)], "now timestamp"), batch_id)
        before = pending.batch(spark, last, _PENDING)
        ended = updated.filter(F.col("end_time").isNotNull()).select("match_id")
        opened = (updated.filter(F.col("start_time").isNotNull() & F.col("end_time").isNull())
                         .select("match_id", "start_time")
                         .join(before.select("match_id", "alerted"), "match_id", "left")
                         .select("match_id", "start_time",
                                 F.coalesce("alerted", F.lit(False)).alias("alerted")))
        carried = before.join(updated.select("match_id"), "match_id", "left_anti")
        candidates = carried.unionByName(opened).join(ended, "match_id", "left_anti").cache()
        if now is None:
            crossed = F.lit(False)
        else:
            crossed = F.col("start_time") + limit <= F.lit(now).cast("timestamp")
        alerts.write(candidates.filter(~F.col("alerted") & crossed)
                               .select("match_id", F.lit("lost").alias("status"), "start_time"),
                     batch_id)
        still = candidates.withColumn("alerted", F.col("alerted") | crossed)
        if now is not None:
            still = still.filter(~F.col("alerted") |
                                 (F.col("start_time") + keep > F.lit(now).cast("timestamp")))
        pending.write(still, batch_id)
        candidates.unpersist()
        updated.unpersist()

    return _run(match_bounds(stream), checkpoint, "update", on_batch)


def match_status_result(spark: SparkSession, log: Changelog,
                        timeout_seconds: int = 7200) -> DataFrame:
    """Final status of every match seen, judged at the latest instant of the stream."""
    state = log.latest(spark, _BOUNDS)
    now = state.agg(F.max("last_seen")).first()[0]
    return status_of(state, F.lit(now).cast("timestamp"), timeout_seconds)


SESSIONS = ("account_id string, session_start timestamp, session_end timestamp, "
            "activities bigint")


def activities(events: DataFrame) -> DataFrame:
    """(account_id, instant) of every player action in a deduplicated event stream."""
    def actor(event_type: str, field: str) -> DataFrame:
        return (typed_facts(events, event_type)
                .select(F.col(field).alias("account_id"), iso_instant("event_time").alias("t")))
    return (actor(S.PLAYER_KILL, "attacker_account_id")
            .unionByName(actor(S.PLAYER_DAMAGE, "attacker_account_id"))
            .unionByName(actor(S.ITEM_PICKUP, "account_id"))
            .filter(F.col("account_id").isNotNull() & F.col("t").isNotNull()))


ACTIVITY_MINUTES = ("account_id string, minute timestamp, first_t timestamp, "
                    "last_t timestamp, activities bigint")


def activity_minutes(events: DataFrame, log: Changelog, checkpoint: str) -> int:
    """Per (player, minute): first and last action instant and the number of actions.

    A plain aggregate in update mode, so each batch writes only the minutes it touched and
    late rows simply update their minute. Sessions split on gaps of many minutes, never
    inside a minute, so :func:`sessions_from_minutes` rebuilds them exactly from this
    summary, in any arrival order.
    """
    per_minute = (activities(events)
                  .groupBy("account_id", F.date_trunc("minute", "t").alias("minute"))
                  .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                       F.count(F.lit(1)).alias("activities")))
    return _run(per_minute, checkpoint, "update", log.write)


def sessions_from_minutes(spark: SparkSession, log: Changelog,
                          gap_seconds: int = 1800) -> DataFrame:
    """Current play sessions from the per-minute activity summary."""
    from arenalog.operators.sessions import sessionize_spans
    minutes = log.latest(spark, ACTIVITY_MINUTES)
    return sessionize_spans(minutes, "account_id", "first_t", "last_t", "activities",
                            gap_seconds)


LEADERBOARD = "rank int, account_id string, kills bigint"


def live_leaderboard(events: DataFrame, board: Changelog, checkpoint: str, k: int = 10) -> int:
    """Top ``k`` killers, updated after every batch from the counts that batch changed.

    Counts only grow, so the new top ``k`` is among the previous top ``k`` and the players
    whose counts changed: each batch reads ``k`` stored rows plus its own updates.
    """
    spark = events.sparkSession
    counts = (typed_facts(events, S.PLAYER_KILL)
              .filter(F.col("attacker_account_id").isNotNull())
              .groupBy(F.col("attacker_account_id").alias("account_id"))
              .agg(F.count(F.lit(1)).alias("kills")))

    def on_batch(updated: DataFrame, batch_id: int) -> None:
        prev = board.previous(spark, batch_id, LEADERBOARD).select("account_id", "kills")
        merged = keep_last(prev.withColumn("_o", F.lit(0))
                               .unionByName(updated.withColumn("_o", F.lit(1))),
                           ["account_id"], ["_o"]).drop("_o")
        # An ordered limit takes the top k inside every task first, so only k rows per
        # task reach the final ranking, however many players a batch touched.
        best = merged.orderBy(F.col("kills").desc(), F.col("account_id")).limit(k)
        ranked = Window.orderBy(F.col("kills").desc(), F.col("account_id"))
        top = best.withColumn("rank", F.row_number().over(ranked))
        board.write(top.select(F.col("rank").cast("int"), "account_id", "kills"), batch_id)

    return _run(counts, checkpoint, "update", on_batch)


def leaderboard_result(spark: SparkSession, board: Changelog) -> DataFrame:
    df = board.all(spark)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id").select("rank", "account_id", "kills")
