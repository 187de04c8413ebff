"""Token-id files: ORC with one row per document, written in ascending doc_id order.

ORC packs the ids with its run-length integer encoding and splits files into stripes that
tasks read in parallel. Row indexes and a Bloom filter on doc_id let a reader skip the stripes
and row groups that hold none of the documents it asks for.

The tokenizers library encodes the texts. Chunks between ASCII white space are encoded once
per worker and kept, since no token crosses white space.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arenalog.llm.storage import read_table, utf8
from arenalog.llm.word_bpe import KEPT_CHUNKS, byte_symbols, read_vocabulary
from arenalog.session import new_run_dir

END_ID = 2
# Texts of printable ASCII and Latin-1 letters need no normalizer but lower-casing, and these
# pieces are the words the vocabulary's own split pattern finds in them. An apostrophe (in
# contractions) and "<" (in special tokens) are left to the library's full path.
PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
PLAIN_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


class KeptChunks(dict):
    """Token ids by chunk, computed on first use."""

    def __init__(self, encode_chunk):
        super().__init__()
        self.encode_chunk = encode_chunk

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= KEPT_CHUNKS:
            self.clear()
        ids = self[chunk] = self.encode_chunk(chunk)
        return ids


class LibraryEncoder:
    """The library's token ids of whole texts, through ids kept per chunk and per word."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.symbols = dict(enumerate(byte_symbols()))
        self.words = KeptChunks(self.encode_word)
        self.chunks = KeptChunks(self.encode_chunk)

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        chunks = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if PLAIN.fullmatch(text):
            return b"".join(map(self.words.__getitem__, PLAIN_PIECES.findall(text.lower())))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_word(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> LibraryEncoder:
    return LibraryEncoder(vocabulary)


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path``, each followed by the end id.

    Documents are dealt to files by ranges of doc_id and sorted within. ``position`` numbers
    the rows in file order: the file's number times 2^33, and the row in it. A null or empty
    text has the end id alone. Rows with the same doc_id follow each other, null ids first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(shared.value), array("I", [END_ID]).tobytes()
        for batch in batches:
            ids = [encoder.encode(t) + end for t in batch.column("text").to_pylist()]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            starts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            values = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(starts, values)],
                ["doc_id", "n_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")
     .withColumn("position", F.monotonically_increasing_id())
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The rows of token files (doc_id, n_tokens, ids, position).

    With ``doc_ids``, stripes and row groups that hold none of them are skipped.
    """
    rows = spark.read.schema("doc_id long, n_tokens long, ids array<int>, position long").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of an array of ids as little-endian unsigned 32-bit integers."""
    @F.pandas_udf("long")
    def checksums(rows: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(x, dtype="<u4").tobytes()) for x in rows], dtype="int64")

    return checksums(ids)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: where its ids start in the whole sequence, how many there
    are, and their checksum.

    Starts are summed per file first, so that no task orders more than one file's documents.
    """
    file = F.shiftright("position", 33)
    sizes = (read_token_files(spark, path).groupBy(file.alias("file")).agg(F.sum("n_tokens").alias("size")))
    before = sizes.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"))
    rows = read_token_files(spark, path).select(
        "doc_id", "n_tokens", "position", file.alias("file"), ids_crc32("ids").alias("ids_crc32"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("position")) - F.col("n_tokens")
    return (rows.withColumn("inside", inside).join(before, "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of all documents and read their index back from them."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"), read_vocabulary("word_bpe_49k.json"), path)
    return token_index(spark, path)
