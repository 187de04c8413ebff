"""Gold tables kept up to date by what newly landed rows change.

An update first works out which deduplicated events the new rows add or replace. It applies
these changes to stored tallies (kills per player and weapon, deaths per player, kills per
match, pickups per category) and derives Gold from the tallies. Only matches with a changed
start, end or kill are put together anew. No update parses the payloads of earlier events;
of these it scans the ids and delivery order, to tell new events from redeliveries.

Everything an update writes goes to folders of its own generation, and its row in the table
``generations`` comes last. Readers and later updates only see finished generations, so an
update that died is repeated from the same state, and no change is ever applied twice.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalog import schemas as S
from arenalog.operators.dedup import keep_first, keep_last
from arenalog.plans import gold, silver
from arenalog.sources.tables import only_if_missing, write_counted

GOLD_TABLES = ("player_stats", "match_summary", "item_category_stats")
PAYLOAD_HASH = "payload_hash"
# Which copy of an event is the first one: the order of ``silver.deduplicated_events``.
FIRST_COPY = [*silver.DELIVERY_ORDER, "event_type", "match_id", "event_time", PAYLOAD_HASH]
EVENT_LOG = (StructType(list(S.BRONZE.fields)).add(PAYLOAD_HASH, "long").add("change", "integer")
             .add("generation", "integer").add("is_bound", "boolean"))
TALLIES = "kind string, key string, value string, n long"
CHANGES = "match_id string, change string, " + ", ".join(
    f"{name} {kind}" for name, kind in (("map_name", "string"), ("mode", "string"), ("team_size", "int"),
                                        ("duration_seconds", "int"), ("survivor_count", "int"),
                                        ("is_complete", "boolean"), ("total_kills", "bigint")))


class GoldStore:
    """Generations of Gold and of the tables that updates build on, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def newest(self, below: int | None = None) -> int | None:
        """The newest finished generation, or the newest one below a number; null if there is none."""
        try:
            done = self.spark.read.schema("generation int").parquet(posixpath.join(self.root, "generations"))
        except AnalysisException as error:
            only_if_missing(error)
            return None
        return done.where(F.lit(True) if below is None else F.col("generation") < below).agg(F.max("generation")).first()[0]

    def path(self, table: str, generation: int) -> str:
        return posixpath.join(self.root, table, f"generation={generation}")

    def write(self, df: DataFrame, table: str, generation: int, partition_by=()) -> int:
        return write_counted(df, self.path(table, generation), "overwrite", partition_by)

    def read(self, table: str, generation: int | None = None) -> DataFrame:
        """A table as of a generation, by default the newest one."""
        return self.spark.read.parquet(self.path(table, self.newest() if generation is None else generation))

    def events(self, below: int) -> DataFrame:
        """Events added (change 1) and replaced (change -1) by all generations below a number."""
        log = self.spark.read.schema(EVENT_LOG).parquet(posixpath.join(self.root, "events"))
        return log.where(F.col("generation") < below)


def tallies(events: DataFrame) -> DataFrame:
    """What deduplicated events add up to, as rows of kind, key, value and n."""
    role = lambda kind, key, value: F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"), value.alias("value"))
    none = F.lit(None).cast("string")
    kills = silver.silver_kills(events).select(F.inline(F.array(
        role("kill", "attacker_account_id", F.col("weapon")), role("death", "victim_account_id", none),
        role("match", "match_id", none)))).where(F.col("key").isNotNull())
    pickups = silver.silver_pickups(events).select(F.lit("pickup").alias("kind"), none.alias("key"), F.col("category").alias("value"))
    return kills.unionByName(pickups).groupBy("kind", "key", "value").agg(F.count("*").alias("n"))


def changed_events(arrived: DataFrame, log: DataFrame) -> DataFrame:
    """The events that ``arrived`` (one row per id) adds to or replaces in the event log.

    Replaced events come as stored, with change -1, beside the new ones with change 1. The log's
    payloads are read for replaced events only, within their landing dates.
    """
    order = lambda df: F.struct(*[df[c] for c in FIRST_COPY])
    stored = log.where("change = 1")
    known = arrived.select("event_id").join(stored, arrived["event_id"].eqNullSafe(stored["event_id"])).select(
        stored["event_id"], "generation", order(stored).alias("stored"))
    known = known.groupBy(F.col("event_id").alias("known_id")).agg(
        F.max_by("stored", "generation").alias("stored"), F.max("generation").alias("known_in"))
    first = (arrived.join(known, arrived["event_id"].eqNullSafe(F.col("known_id")), "left")
             .where(F.col("known_in").isNull() | (order(arrived) < F.col("stored"))))
    added = first.select(*arrived.columns, F.lit(1).alias("change"))
    beaten = first.where(F.col("known_in").isNotNull()).select("known_id", "known_in", F.col("stored.ingestion_date").alias("landed"))
    dates = [r["landed"] for r in beaten.select("landed").distinct().collect()]
    if not dates:
        return added
    replaced = stored.where(F.col("ingestion_date").isin(dates)).join(
        beaten, stored["event_id"].eqNullSafe(F.col("known_id")) & (F.col("generation") == F.col("known_in")))
    return added.unionByName(replaced.select(*arrived.columns, F.lit(-1).alias("change")))


def current_bounds(log: DataFrame, matches: DataFrame) -> DataFrame:
    """The start and end events of ``matches`` as they stand after all changes."""
    bounds = log.where("is_bound").join(matches, "match_id", "left_semi")
    return keep_last(bounds, ["event_id"], ["generation", "change"], hashed=["payload"]).where("change = 1")


def update_gold(store: GoldStore, landed: DataFrame, history: DataFrame, generation: int) -> None:
    """Bring Gold up to date with newly landed Bronze rows, as generation ``generation``.

    Afterwards, every Gold table equals its query over all rows landed so far. ``history`` is the
    current profile history. Without earlier generations, this is the first build of Gold.
    """
    before = store.newest(below=generation)
    hashed = landed.select(*S.BRONZE_COLUMNS, F.xxhash64("payload").alias(PAYLOAD_HASH))
    arrived = keep_first(hashed, ["event_id"], FIRST_COPY, hashed=["payload"])
    if before is not None:
        store.write(arrived, "arrived", generation)
        arrived = changed_events(store.read("arrived", generation), store.events(generation))
    else:
        arrived = arrived.withColumn("change", F.lit(1))
    is_bound = F.coalesce(F.col("event_type").isin(S.MATCH_START, S.MATCH_END), F.lit(False))
    store.write(arrived.withColumn("is_bound", is_bound), "events", generation, ["is_bound"])
    changes = store.events(generation + 1).where(F.col("generation") == generation)

    signed = tallies(changes.where("change = 1")).unionByName(
        tallies(changes.where("change = -1")).withColumn("n", -F.col("n")))
    if before is not None:
        signed = signed.unionByName(store.read("tallies", before).select("kind", "key", "value", "n"))
    store.write(signed.groupBy("kind", "key", "value").agg(F.sum("n").alias("n")).where("n != 0"),
                "tallies", generation, ["kind"])
    counted = store.spark.read.schema(TALLIES).parquet(store.path("tallies", generation))
    of = lambda kind: counted.where(F.col("kind") == kind)

    store.write(of("pickup").select(F.col("value").alias("category"), F.col("n").alias("pickup_count")),
                "item_category_stats", generation)
    roles = counted.where(F.col("kind").isin("kill", "death")).groupBy(F.col("key").alias("account_id"))
    store.write(gold.player_table(
        roles.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(f"{kind}_count")
                    for kind in ("kill", "death")]),
        of("kill").select(F.col("key").alias("account_id"), F.col("value").alias("weapon"), F.col("n").alias("weapon_kill_count")),
        history), "player_stats", generation)

    in_matches = changes.where(F.col("is_bound") | (F.col("event_type") == S.PLAYER_KILL))
    touched = in_matches.select("match_id").where(F.col("match_id").isNotNull()).distinct()
    summary = gold.match_table(silver.silver_matches(current_bounds(store.events(generation + 1), touched)),
                               of("match").select(F.col("key").alias("match_id"), F.col("n").alias("total_kills")))
    if before is not None:
        summary = summary.unionByName(store.read("match_summary", before).join(touched, "match_id", "left_anti"))
    store.write(summary, "match_summary", generation)
    store.write(store.spark.range(1).select(F.lit(before).cast("int").alias("built_on")), "generations", generation)


def changed_matches(store: GoldStore, before: int | None) -> DataFrame:
    """Matches whose summary is new or differs from that of generation ``before``, with the new values."""
    after = store.newest()
    if after is None or after == before:
        return store.spark.createDataFrame([], CHANGES)
    new = store.read("match_summary", after)
    if before is None:
        return new.select("match_id", F.lit("added").alias("change"), *new.columns[1:])
    old = store.read("match_summary", before).select("match_id", F.struct(*new.columns[1:]).alias("old"))
    change = (F.when(F.col("old").isNull(), "added")
              .when(~F.col("old.is_complete") & F.col("is_complete"), "completed").otherwise("updated"))
    return (new.join(old, "match_id", "left").where(~F.struct(*new.columns[1:]).eqNullSafe(F.col("old")))
            .select("match_id", change.alias("change"), *new.columns[1:]))


def follow_bronze(store: GoldStore, landed: DataFrame, history: DataFrame, checkpoint: str) -> None:
    """Update Gold with every row of the Bronze stream ``landed`` that no earlier run has applied.

    A batch's generation follows from its number in the checkpoint, so a repeated batch replaces
    its own unfinished generation. Generation 0 is left to the rows that landed before the stream.
    """
    def apply(rows: DataFrame, batch_id: int) -> None:
        update_gold(store, rows, history, batch_id + 1)

    (landed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
