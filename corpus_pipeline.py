"""Prepare a text corpus for training: reject poor texts, drop near-duplicates, mix the sources
to their target weights, and encode what is left.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes it to the shared
checkpoint folder and hands the stored table to the next stage, so a lost executor never costs
more than the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalog.llm import mixing, quality, simhash, word_bpe
from arenalog.llm.storage import read_table, saved


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier learned from the labels does not reject."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three words differ in up to 3 bits."""
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents cut and repeated so that each source comes near its target."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return word_bpe.tokenize(docs, word_bpe.read_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
