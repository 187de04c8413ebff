"""Reading source tables and writing layer tables.

Source tables are Parquet datasets named ``<name>.parquet`` inside one folder. Layer
tables (Bronze, Silver, Gold, the ledger) live under a lake root, each in its own folder.
Writers report the number of rows written through an ``Observation`` collected while the
write runs, so counting never re-executes a plan.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalog import schemas as S


def only_if_missing(error: AnalysisException) -> None:
    """Go on if nothing has been written yet; any other failure to read is passed on."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


class SourceTables:
    """The landed tables of one deployment, read lazily with column pruning."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def envelopes(self) -> DataFrame:
        """Bronze envelopes as landed (all history)."""
        return self.read("match_envelopes").select(*S.BRONZE_COLUMNS)

    def broker_records(self) -> DataFrame:
        return self.read("broker_records")

    def snapshots(self) -> DataFrame:
        return self.read("profile_snapshots").select(*S.PROFILE_SNAPSHOT.fieldNames())

    def telemetry(self) -> DataFrame:
        return self.read("telemetry_dumps")

    def ledger(self) -> DataFrame:
        return self.read("quality_ledger")

    def item_catalog(self) -> DataFrame:
        return self.read("item_catalog")

    def quality_limits(self) -> DataFrame:
        return self.read("quality_limits")


class Lake:
    """Bronze, Silver and Gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, name: str) -> str:
        return posixpath.join(self.root, layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def stored(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """The table as stored, or no rows if it hasn't been written yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(layer, name)).select(*schema.fieldNames())
        except AnalysisException as error:
            only_if_missing(error)
            return self.spark.createDataFrame([], schema)

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by=()) -> int:
        """Replace the table with ``df`` and return the number of rows written."""
        return write_counted(df, self.path(layer, name), "overwrite", partition_by)

    def append(self, df: DataFrame, layer: str, name: str, partition_by=()) -> int:
        return write_counted(df, self.path(layer, name), "append", partition_by)


def write_counted(df: DataFrame, path: str, mode: str, partition_by=(), **options) -> int:
    """Write ``df`` as Parquet and return the rows written, observed during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


class BucketedStore:
    """A Parquet table split into hash buckets of a key, so a merge rewrites only the
    buckets that a batch touches instead of the whole table.

    Writes go to a staging folder first and are then swapped into the store with dynamic
    partition overwrite, so a failed merge leaves the stored buckets as they were and a
    retry simply runs again.
    """

    BUCKET = "key_bucket"

    def __init__(self, spark: SparkSession, path: str, keys, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.buckets = buckets

    def bucket_of(self, df: DataFrame):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets))

    def write(self, df: DataFrame) -> int:
        """Replace the whole table."""
        return write_counted(df.withColumn(self.BUCKET, self.bucket_of(df)), self.path,
                             "overwrite", [self.BUCKET])

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read_rows(self) -> DataFrame:
        return self.read().drop(self.BUCKET)

    def touched(self, batch: DataFrame) -> DataFrame:
        """Stored rows living in the buckets that ``batch`` falls into (bucket-pruned)."""
        ids = [r[0] for r in batch.select(self.bucket_of(batch).alias("b")).distinct().collect()]
        return self.read().filter(F.col(self.BUCKET).isin(ids)).drop(self.BUCKET)

    def replace_buckets(self, rows: DataFrame, staging: str) -> int:
        """Overwrite exactly the buckets present in ``rows`` with ``rows``."""
        return overwrite_partitions(rows.withColumn(self.BUCKET, self.bucket_of(rows)),
                                    self.path, [self.BUCKET], staging)


def overwrite_partitions(rows: DataFrame, path: str, partition_by, staging: str) -> int:
    """Replace exactly the partitions of ``path`` that ``rows`` holds; others stay.

    ``rows`` is written to ``staging`` first (it may be computed from the very partitions it
    replaces), then swapped in with dynamic partition overwrite.
    """
    spark = rows.sparkSession
    write_counted(rows, staging, "overwrite", partition_by)
    staged = spark.read.schema(rows.schema).parquet(staging)
    return write_counted(staged, path, "overwrite", partition_by, partitionOverwriteMode="dynamic")
