"""Reading input tables and keeping intermediate ones where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalog.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, which may be a file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it back.

    This cuts the lineage: the loss of an executor costs only the tasks it was running.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")
