"""Data-quality checks: malformed events, ledger alerts, loss trend, profile defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalog import schemas as S
from arenalog.functions import is_json_object, json_fields, text_second
from arenalog.operators.ordered import next_marked, with_halo
from arenalog.plans.silver import DELIVERY_ORDER

# Ledger figures that alert limits may name.
LEDGER_METRICS = ("duplicate_count", "incomplete_matches", "loss_ratio", "total_events",
                  "total_matches")


def malformed_events(events: DataFrame) -> DataFrame:
    """Deduplicated events that cannot become typed facts, with the first failed check."""
    reason = (F.when(F.col("event_id").isNull() | F.col("event_type").isNull(), "undecoded")
               .when(~F.col("event_type").isin(*S.EVENT_TYPES), "unknown_type")
               .when(F.col("match_id").isNull(), "missing_match")
               .when(F.col("event_time").isNull() | ~text_second("event_time"), "bad_time")
               .when(~is_json_object("payload"), "bad_payload"))
    return (events.select("event_id", "event_type", "match_id", "event_time", "payload",
                          "kafka_partition", "kafka_offset", reason.alias("reason"))
                  .filter(F.col("reason").isNotNull()))


def quality_breaches(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """Ledger runs whose figures exceed a configured limit (strictly greater).

    The ledger is unpivoted into (run, metric, value) rows and joined with the limits on
    the metric name; limits naming no ledger figure, or without a value, match nothing.
    """
    long = ledger.unpivot(["run_timestamp"], list(LEDGER_METRICS), "metric", "value")
    long = long.withColumn("value", F.col("value").cast("double"))
    active = limits.filter(F.col("max_value").isNotNull()).select(
        "metric", F.col("max_value").cast("double").alias("max_value"))
    return (long.join(active, "metric", "inner")
                .filter(F.col("value") > F.col("max_value"))
                .select("run_timestamp", "metric", "value", "max_value"))


def quality_alerts(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per incident: an unbroken series of ledger runs in which a metric exceeded its limit.

    Runs of one incident share the next run without a breach, which resolves it. ``message`` is the
    body for a chat webhook.
    """
    breaches = quality_breaches(ledger, limits).groupBy("metric", "run_timestamp").agg(
        F.count("*").alias("breaches"), F.max("value").alias("worst_value"), F.max("max_value").alias("max_value"))
    runs = ledger.select("run_timestamp").distinct().select(
        "run_timestamp", F.explode(F.array(*map(F.lit, LEDGER_METRICS))).alias("metric"))
    judged = runs.join(breaches, ["metric", "run_timestamp"], "left")
    text = F.format_string("%s reached %s, its limit is %s", "metric", F.col("worst_value").cast("string"),
                           F.col("max_value").cast("string"))
    return (next_marked(judged, ["metric"], "run_timestamp", F.col("breaches").isNull(), "resolved_at")
            .where(F.col("breaches").isNotNull()).groupBy("metric", "resolved_at")
            .agg(F.min("run_timestamp").alias("opened_at"), F.max("run_timestamp").alias("last_breach_at"),
                 F.sum("breaches").alias("breaches"), F.max("worst_value").alias("worst_value"),
                 F.max("max_value").alias("max_value"))
            .select("metric", "opened_at", "last_breach_at", "resolved_at", "breaches", "worst_value", "max_value",
                    F.to_json(F.struct(text.alias("text"))).alias("message")))


LEDGER_ORDER = ["run_timestamp", "total_events", "total_matches", "incomplete_matches",
                "duplicate_count"]


def ledger_loss_trend(ledger: DataFrame, runs: int = 5, bucket_seconds: int = 3600) -> DataFrame:
    """Moving mean of the loss ratio over the last ``runs`` runs, and its change.

    Runs are ordered by time (then by their figures). The windows run per hour of
    ``run_timestamp``, each hour with the ``runs - 1`` runs before it copied in, so the
    ledger is never gathered into a single task however long it grows.
    """
    bucket = F.floor(F.unix_micros("run_timestamp") / F.lit(bucket_seconds * 1_000_000))
    rows = with_halo(ledger.select(*LEDGER_ORDER, "loss_ratio"), LEDGER_ORDER, bucket, runs - 1)
    w = Window.partitionBy("_b").orderBy(*LEDGER_ORDER)
    return (rows.select(
                "run_timestamp", "loss_ratio", "_own",
                F.avg("loss_ratio").over(w.rowsBetween(-(runs - 1), 0)).alias(f"avg_loss_{runs}"),
                (F.col("loss_ratio") - F.lag("loss_ratio").over(w)).alias("delta"))
                .filter(F.col("_own")).drop("_own"))


def snapshot_issues(snapshots: DataFrame) -> DataFrame:
    """Defects per (account, snapshot date): repeats, conflicts, null or unknown tiers."""
    keys = ["account_id", "snapshot_date"]
    exact = (snapshots.groupBy(*keys, "season", "tier", "nickname")
                      .agg(F.count(F.lit(1)).alias("_n")))
    groups = exact.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.max("_n").alias("_max"),
        F.count(F.lit(1)).alias("_versions"),
        F.bool_or(F.col("tier").isNull()).alias("_null"),
        F.bool_or(F.col("tier").isNotNull() & ~F.col("tier").isin(*S.TIERS)).alias("_unknown"))
    issues = F.array(
        F.when(F.col("_max") > 1, F.lit("repeated_row")),
        F.when(F.col("_versions") > 1, F.lit("conflicting_values")),
        F.when(F.col("_null"), F.lit("null_tier")),
        F.when(F.col("_unknown"), F.lit("unknown_tier")))
    return (groups.select(*keys, F.explode(issues).alias("issue"), "rows")
                  .filter(F.col("issue").isNotNull()))


def classify_items(pickups: DataFrame, catalog: DataFrame, default: str = "Ammo") -> DataFrame:
    """Catalog category of each picked-up item (default class when unknown) and whether
    the category reported in the event agrees. The catalog is a fixed list of items, so
    the planner broadcasts it from its measured size."""
    cat = catalog.select("item_id", F.col("category").alias("_cat"))
    return (pickups.select("event_id", "item_id", F.col("category").alias("reported_category"))
                   .join(cat, "item_id", "left")
                   .select("event_id", "item_id", "reported_category",
                           F.coalesce(F.col("_cat"), F.lit(default)).alias("category"))
                   .withColumn("agrees", F.coalesce(
                       F.col("reported_category") == F.col("category"), F.lit(False))))


def payload_schema_drift(events: DataFrame) -> DataFrame:
    """Payload fields by event type and JSON type, with the number of events that have them.

    Typed tables null a field of the wrong type and skip undeclared ones; this shows both,
    and declared fields that a payload lacks (type ``absent``). Payloads that are no JSON
    object are left out. If an object repeats a name, its last value counts.
    """
    declared = F.create_map(*[part for name, schema in S.PAYLOADS.items() for part in (
        F.lit(name), F.create_map(*[F.lit(x) for f in schema for x in (f.name, f.dataType.typeName())]))])
    last = lambda fields, name: F.get(F.reverse(F.filter(F.map_entries(fields), lambda e: e["key"] == name)), F.lit(0))
    names = F.array_distinct(F.concat(F.map_keys("fields"), F.map_keys("declared")))
    found = (events.filter(F.col("event_type").isin(*S.EVENT_TYPES) & is_json_object("payload"))
             .select("event_type", json_fields("payload").alias("fields"),
                     # Variants do not tell 4.0 from 4; the text does.
                     F.from_json("payload", "map<string,string>").alias("texts"),
                     declared[F.col("event_type")].alias("declared"))
             .select("event_type", "declared", F.explode(F.transform(names, lambda name: F.struct(
                 name.alias("field"), last("fields", name).alias("entry"),
                 last("texts", name)["value"].alias("text")))).alias("f"))
             .select("event_type", "f.field", F.col("declared")[F.col("f.field")].alias("wanted"),
                     F.col("f.entry").isNull().alias("absent"),
                     F.schema_of_variant("f.entry.value").alias("kind"), "f.text"))
    json_type = (F.when(F.col("absent"), "absent")
                  .when(F.col("kind").isNull() | (F.col("kind") == "VOID"), "null")
                  .when(F.col("kind") == "STRING", "string").when(F.col("kind") == "BOOLEAN", "boolean")
                  .when(F.col("kind").startswith("OBJECT"), "object")
                  .when(F.col("kind").startswith("ARRAY"), "array")
                  .when(F.col("text").rlike(r"^-?\d+$"), "integer")
                  .otherwise("number"))
    fits = ((F.col("json_type") == "null")
            | ((F.col("wanted") == "string") & (F.col("json_type") == "string"))
            | (F.col("wanted").isin("integer", "double") & (F.col("json_type") == "integer"))
            | ((F.col("wanted") == "double") & (F.col("json_type") == "number")))
    status = (F.when(F.col("wanted").isNull(), "undeclared").when(F.col("json_type") == "absent", "missing")
               .when(fits, "expected").otherwise("wrong_type"))
    return (found.withColumn("json_type", json_type).groupBy("event_type", "field", "wanted", "json_type")
                 .agg(F.count(F.lit(1)).alias("events"))
                 .select("event_type", "field", "json_type", "events", status.alias("status")))


def ledger_backfill(bronze: DataFrame) -> DataFrame:
    """The quality figures of a run after every landing day, over what had landed by then.

    Nothing is rebuilt per day. An event's first copy holds from the day it lands until an earlier
    one does, which gives starts and ends with validity intervals. A match's intervals add up to
    the days on which its state changes, and running sums over the days give the figures.
    """
    day = F.col("ingestion_date")
    copy = F.struct(*DELIVERY_ORDER, "event_type", "match_id", "event_time", F.xxhash64("payload").alias("payload"))
    # Copies of one day are reduced first, so even events without an id are one row per day.
    daily = bronze.groupBy("event_id", day).agg(F.count("*").alias("landed"), F.min(copy).alias("copy"))
    days = Window.partitionBy("event_id").orderBy(day)
    versions = (daily.withColumn("held", F.min("copy").over(days)).withColumn("is_new", F.row_number().over(days) == 1)
                .withColumn("before", F.lag("held").over(days)))
    counts = versions.groupBy(day).agg(F.sum("landed").alias("landed"), F.count_if("is_new").alias("events"))

    def bound(version: str, sign: int):
        is_start = F.col(f"{version}.event_type") == S.MATCH_START
        is_end = (F.col(f"{version}.event_type") == S.MATCH_END) & F.col(f"{version}.event_time").isNotNull()
        return F.struct(F.col(f"{version}.match_id").alias("match_id"), F.when(is_start, sign).otherwise(0).alias("starts"),
                        F.when(is_end, sign).otherwise(0).alias("ends"))

    changed = versions.where(~F.col("held").eqNullSafe(F.col("before")))
    bounds = (changed.select(day, F.inline(F.array(bound("held", 1), bound("before", -1))))
              .where(F.col("match_id").isNotNull() & ((F.col("starts") != 0) | (F.col("ends") != 0)))
              .groupBy("match_id", day).agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    in_match = Window.partitionBy("match_id").orderBy(day)
    started, ended = F.sum("starts").over(in_match) > 0, F.sum("ends").over(in_match) > 0
    states = bounds.select("match_id", day, started.cast("int").alias("started"), (started & ~ended).cast("int").alias("open"))
    moved = lambda state: F.sum(F.col(state) - F.col(f"{state}_before"))
    matches = (states.withColumn("started_before", F.lag("started", 1, 0).over(in_match))
               .withColumn("open_before", F.lag("open", 1, 0).over(in_match))
               .groupBy(day).agg(moved("started").alias("matches"), moved("open").alias("open")))
    # One row per landing day from here on.
    so_far = Window.orderBy(day)
    total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(so_far)
    return (counts.join(matches, "ingestion_date", "left")
            .select(day.alias("run_date"), (total("landed") - total("events")).alias("duplicate_count"),
                    total("open").alias("incomplete_matches"), total("events").alias("total_events"),
                    total("matches").alias("total_matches"))
            .withColumn("loss_ratio", F.coalesce(F.try_divide(F.col("incomplete_matches").cast("double"), "total_matches"), F.lit(0.0)))
            .select("run_date", "duplicate_count", "incomplete_matches", "loss_ratio", "total_events", "total_matches"))
