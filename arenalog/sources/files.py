"""File sources and sinks: daily JSON array files, JSON Lines, raw telemetry dumps.

JSON arrays (one per file) are not splittable, so each file is one task; JSON Lines are
splittable and are what the exporters write. The layout is always an explicit argument:
reading JSON Lines as arrays would silently return only the first record of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from arenalog import schemas as S

_JSON_NULLS = {"ignoreNullFields": "false"}


def read_json_arrays(spark: SparkSession, folder: str, schema: StructType | None,
                     glob: str = "*.json") -> DataFrame:
    """One row per element of the JSON array files in ``folder`` matching ``glob``.

    Absent or null fields are null; other files in the folder are ignored; an empty folder
    gives an empty table. Without a schema the fields are inferred, every value read as
    text (dates stay ISO text), which costs an extra pass over the files.
    """
    reader = spark.read.option("multiLine", True).option("pathGlobFilter", glob)
    if schema is None:
        reader = reader.option("primitivesAsString", True)
    else:
        reader = reader.schema(schema)
    return reader.option("mode", "PERMISSIVE").json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(folder)


def read_envelope_files(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event files, each one JSON array of envelopes."""
    return read_json_arrays(spark, folder, S.ENVELOPE)


def read_profile_file(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Profile snapshots stored as one JSON array; dates stay text. With ``infer`` the
    columns are discovered from the file instead of the declared snapshot schema."""
    if infer:
        return read_json_arrays(spark, path, None, glob="*").select(
            *S.PROFILE_SNAPSHOT.fieldNames())
    return read_json_arrays(spark, path, S.PROFILE_SNAPSHOT, glob="*")


def read_telemetry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw per-match telemetry files (``<match_id>.json`` or ``.json.gz``), one JSON array
    each, as one row per element: match id, position, record type and the element's JSON.

    The codec follows the file suffix. Each file is read whole by one task (a dump belongs
    to one match) and its array is split with ``from_json`` into raw element texts.
    """
    raw = (spark.read.option("pathGlobFilter", "*.{json,json.gz}")
                .text(folder, wholetext=True)
                .select(F.col("_metadata.file_name").alias("file"), "value"))
    elements = F.from_json("value", "array<string>")
    match_id = F.regexp_replace("file", r"\.json(\.gz)?$", "")
    exploded = raw.select(match_id.alias("match_id"),
                          F.posexplode(elements).alias("seq", "body"))
    return exploded.select(
        "match_id", F.col("seq").cast("int").alias("seq"),
        F.from_json("body", "_T string")["_T"].alias("record_type"), "body")


def match_start_day(envelopes: DataFrame) -> DataFrame:
    """Per match id, the first 10 characters of its earliest start time."""
    return (envelopes.filter((F.col("event_type") == S.MATCH_START) &
                             F.col("match_id").isNotNull() & F.col("event_time").isNotNull())
                     .groupBy("match_id")
                     .agg(F.substring(F.min("event_time"), 1, 10).alias("day")))


def export_daily_json(envelopes: DataFrame, folder: str) -> None:
    """Write the envelopes as JSON Lines under ``day=YYYY-MM-DD`` (day of match start),
    rows without a started match under ``day=unknown``; nulls are written as JSON null.
    ``folder`` must not exist yet: an export never replaces files it did not write."""
    days = match_start_day(envelopes)
    out = (envelopes.select(*S.ENVELOPE_COLUMNS)
                    .join(days, "match_id", "left")
                    .select(F.coalesce(F.col("day"), F.lit("unknown")).alias("day"),
                            *S.ENVELOPE_COLUMNS))
    (out.write.mode("errorifexists").options(**_JSON_NULLS)
        .partitionBy("day").json(folder))


def read_daily_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read back an export written by :func:`export_daily_json`, day kept as text."""
    schema = StructType(list(S.ENVELOPE.fields) + [StructField("day", StringType(), True)])
    df = spark.read.schema(schema).json(folder)
    return df.select("day", *S.ENVELOPE_COLUMNS)
