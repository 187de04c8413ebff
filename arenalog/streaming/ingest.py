"""Landing topic records and event files into Bronze with Structured Streaming.

Each run processes everything available and stops (``availableNow``). The checkpoint
records consumed offsets or files, and the file sink's commit log makes each micro-batch
visible exactly once, so a rerun without new input adds nothing and a run that died part
way is completed by the next one without landing a record twice. Late events are never
dropped: there is no watermark, and rows land under the run's date.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalog import schemas as S
from arenalog.sources.records import decode_records


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files: int | None = None, **options) -> DataFrame:
    """A stream over the files of a folder (a table stored as one too), or over one file."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for k, v in options.items():
        reader = reader.option(k, v)
    if path.rstrip("/").endswith(f".{fmt}") and not is_folder(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def drain(query) -> int:
    """Wait for an ``availableNow`` query and return the input rows it processed.

    Spark keeps the progress of the last batches only, so it is gathered while they run.
    """
    rows: dict[int, int] = {}
    done = False
    while not done:
        done = query.awaitTermination(1)
        rows.update((p["batchId"], p["numInputRows"]) for p in query.recentProgress)
    return sum(rows.values())


def land_records(records: DataFrame, bronze_path: str, checkpoint: str,
                 run_date) -> int:
    """Append decoded topic records to Bronze, partitioned by landing date.

    ``records`` is a stream with the topic reader's columns (from the Kafka source or any
    other stream of the same shape). Returns the number of rows landed by this run.
    """
    rows = decode_records(records, run_date)
    query = (rows.writeStream.format("parquet")
                 .outputMode("append")
                 .option("checkpointLocation", checkpoint)
                 .partitionBy("ingestion_date")
                 .trigger(availableNow=True)
                 .start(bronze_path))
    return drain(query)


def land_event_files(spark: SparkSession, folder: str, out_path: str, checkpoint: str) -> int:
    """Append every not yet processed JSON Lines envelope file of ``folder`` to a Parquet
    folder, with the name of the file each row came from."""
    stream = file_stream(spark, folder, S.ENVELOPE, fmt="json")
    rows = stream.select(*S.ENVELOPE_COLUMNS, F.col("_metadata.file_name").alias("source_file"))
    query = (rows.writeStream.format("parquet")
                 .outputMode("append")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start(out_path))
    return drain(query)


def land_topic(spark: SparkSession, servers: str, topic: str, bronze_path: str,
               checkpoint: str, run_date) -> int:
    """Land everything available on a Kafka topic into Bronze and stop: the first run
    starts from the earliest offset, later runs from the checkpoint. Needs the Spark
    Kafka connector on the classpath."""
    from arenalog.sources.records import topic_stream
    return land_records(topic_stream(spark, servers, topic), bronze_path, checkpoint, run_date)
