"""A table that many runs append to, and whose small files can be merged without a pause.

Every run writes to folders of its own, one per landing date. A manifest names the folders that
make up the table, and a run's rows appear when the next version of the manifest does, in one
file. Compaction writes a date's rows anew as a run of its own and then swaps the manifest
entries, so readers see the small files or the merged ones, and a run that stopped part way
leaves the table as it was.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from arenalog.sources.tables import only_if_missing

TARGET_BYTES = 128 << 20
FILES = "date date, day string, row_count long, files long, bytes long"
FILE = StructType().add("_metadata", StructType().add("file_path", "string").add("file_size", "long").add("row_index", "long"))
MANIFEST = StructType().add("day", "string").add("folder", "string").add("run", "string").add("version", "integer")


class RunTable:
    """The table under ``root``, partitioned by the column ``date``.

    One writer at a time may change it; a second one fails when it writes the same version of the
    manifest. Folders that the manifest no longer names stay for readers that still use them, and
    for the storage's own retention to remove.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, date: str = "ingestion_date"):
        self.spark = spark
        self.data = posixpath.join(root, "data")
        self.manifest = posixpath.join(root, "manifest")
        self.schema = schema
        self.date = date

    def stored(self, path: str, schema: StructType) -> DataFrame:
        """What is stored at ``path``, with its files; no rows if nothing has been written yet."""
        try:
            return self.spark.read.schema(schema).parquet(path).select("*", "_metadata")
        except AnalysisException as error:
            only_if_missing(error)
            return self.spark.createDataFrame([], StructType([*schema.fields, *FILE.fields]))

    def live(self) -> tuple[int, DataFrame]:
        """The manifest's newest version, and the folders that it names."""
        versions = self.stored(self.manifest, MANIFEST)
        newest = versions.agg(F.max("version")).first()[0] or 0
        return newest, versions.where(F.col("version") == newest).select("day", "folder", "run")

    def rows(self) -> DataFrame:
        """The table's rows with their ``folder``, ``day`` and file."""
        _, live = self.live()
        folders = StructType([*self.schema.fields, StructField("folder", StringType())])
        stored = self.stored(self.data, folders).withColumn("day", F.coalesce(F.col(self.date).cast("string"), F.lit("")))
        return stored.join(live, ["folder", "day"], "left_semi")

    def read(self) -> DataFrame:
        return self.rows().select(*self.schema.fieldNames())

    def files(self) -> DataFrame:
        """Rows, files and stored bytes per date."""
        per_file = self.rows().groupBy(self.date, "day", F.col("_metadata.file_path").alias("file")).agg(
            F.count("*").alias("rows"), F.max("_metadata.file_size").alias("size"))
        return per_file.groupBy(self.date, "day").agg(
            F.sum("rows").alias("row_count"), F.count("*").alias("files"), F.sum("size").alias("bytes"))

    def write(self, rows: DataFrame, run: str) -> DataFrame:
        """Write ``rows`` to a new folder, and return its entries for the manifest."""
        folder = uuid.uuid4().hex
        path = posixpath.join(self.data, f"folder={folder}")
        rows.select(*self.schema.fieldNames()).write.partitionBy(self.date).parquet(path)
        written = self.spark.read.schema(self.schema).parquet(path)
        day = F.coalesce(F.col(self.date).cast("string"), F.lit(""))
        return written.select(day.alias("day"), F.lit(folder).alias("folder"), F.lit(run).alias("run")).distinct()

    def commit(self, version: int, live: DataFrame) -> None:
        live.coalesce(1).write.parquet(posixpath.join(self.manifest, f"version={version}"))

    def append(self, rows: DataFrame, run: str) -> None:
        """Add ``rows`` as those of ``run``. Repeating a run that is in the table changes nothing."""
        version, live = self.live()
        if self.stored(self.manifest, MANIFEST).where(F.col("run") == run).isEmpty():
            self.commit(version + 1, live.unionByName(self.write(rows, run)))

    def compact(self, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Merge the files of every date that has over one file more than its size asks for.

        Returns per date its rows, and its data files before and after. Merged files take less
        space at times, so dates are checked again until none is left to merge.
        """
        before = self.spark.createDataFrame(self.files().collect(), FILES.replace("date", self.date, 1))
        after = before
        asked = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))
        while sizes := after.where(F.col("files") > asked + 1).select("day", asked.cast("int").alias("parts")).collect():
            parts = F.broadcast(self.spark.createDataFrame(sizes, "day string, parts int"))  # one row per date
            version, live = self.live()
            part = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("parts"))
            rows = self.rows().join(parts, "day").repartition(sum(r["parts"] for r in sizes), F.col("day"), part)
            merged = self.write(rows, f"compaction {version + 1}")
            self.commit(version + 1, live.join(parts, "day", "left_anti").unionByName(merged))
            after = self.spark.createDataFrame(self.files().collect(), FILES.replace("date", self.date, 1))
        return (after.withColumnRenamed("files", "files_after")
                .join(before.select("day", F.col("files").alias("files_before")), "day")
                .select(self.date, "row_count", "files_before", "files_after"))
