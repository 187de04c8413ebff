"""Byte-pair encoding and decoding with a word-level vocabulary file.

The parts of many words stand in one array, next to the merge ranks of adjacent parts. In every
round each word's lowest rank is looked up, the boundary it stands for is deleted, and the two
neighbouring ranks are refreshed, until no rank is left. Very long words use a heap of the same
ranks, which gives the same parts without scanning the whole array for every merge.

Texts are cut at ASCII white space first. No token crosses it, so the ids of such a chunk are
the same wherever it stands, and each worker keeps those of the chunks it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from arenalog.llm.storage import read_table, utf8

NO_RANK = 1 << 30
# Words with more bytes are merged through a heap.
SHORT_WORD = 64
# A worker forgets its chunks once it holds so many, to bound its memory.
KEPT_CHUNKS = 300_000
# Texts of about so many bytes are encoded at once and their results handed on.
BYTES_AT_ONCE = 1 << 20


def byte_symbols() -> list[str]:
    """The letter that stands for each byte: itself if it is printable, else the next free
    one from code point 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    symbols = {b: chr(b) for b in shown}
    symbols.update((b, chr(256 + i)) for i, b in enumerate(b for b in range(256) if b not in symbols))
    return [symbols[b] for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file of the kind with word ends."""

    def __init__(self, vocabulary: str):
        stated = json.loads(vocabulary)
        model = stated["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")"
                                          if self.special else r"(?!)")
        # Line ends separate the chunks that are encoded together.
        self.pieces = regex.compile(stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        by_id = {i: t.encode() for t, i in [*ids.items(), *self.special.items()]}
        self.tokens = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[s] for s in byte_symbols()])
        self.last = np.array([ids[s + end] for s in byte_symbols()])
        self.merged = np.array([ids[left + right] for left, right in model["merges"]])
        self.ranks = {ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(model["merges"])}
        pairs = np.fromiter(self.ranks, np.int64, len(self.ranks))
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.fromiter(self.ranks.values(), np.int64, len(pairs))[order]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The token ids of each text."""
        # Special tokens are matched as written; in other texts the case of ASCII letters is moot.
        marked = pc.match_substring(texts, "<|")
        split = pc.ascii_split_whitespace(pc.if_else(marked, texts, pc.ascii_lower(texts)))
        chunks = split.flatten().dictionary_encode()
        ids = self.encode_chunks(chunks.dictionary.cast(pa.binary()).to_pylist())
        stops = np.cumsum([0, *map(len, ids)]) // 4
        by_chunk = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), np.frombuffer(b"".join(ids), "<u4"))
        found = by_chunk.take(chunks.indices)
        return pa.ListArray.from_arrays(found.offsets.take(split.offsets), found.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The tokens of each list of ids with a space between them, in UTF-8."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), b" ")

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of distinct chunks, as little-endian unsigned 32-bit integers."""
        if len(self.known) > KEPT_CHUNKS:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        marked, plain = [c for c in new if b"<|" in c], [c for c in new if b"<|" not in c]
        self.known.update(zip(marked, map(self.encode_marked, marked)))
        self.known.update(zip(plain, self.encode_plain(plain)))
        return [self.known[c] for c in chunks]

    def encode_marked(self, chunk: bytes) -> bytes:
        """The ids of a chunk that may hold special tokens."""
        parts = self.special_text.split(chunk.decode())
        return b"".join(array("I", [self.special[part]]).tobytes() if i % 2 else self.encode_plain([part.encode()])[0]
                        for i, part in enumerate(parts))

    def encode_plain(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each chunk, special tokens aside."""
        # Sigma is lower-cased letter by letter, whatever its place in the word.
        text = unicodedata.normalize("NFC", b"\n".join(chunks).decode()).replace("Σ", "σ").lower()
        words = [w.encode() for w in self.pieces.findall(text)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        parts = self.inner[letters]
        ends = np.cumsum(sizes) - 1
        parts[ends] = self.last[letters[ends]]
        separator = letters[ends] == ord("\n")
        chunk = np.cumsum(separator)
        word = np.repeat(np.arange(len(words)), sizes)
        short = np.repeat((sizes <= SHORT_WORD) & ~separator, sizes)
        done = [self.merge(parts[short], word[short])]
        for i in np.flatnonzero(sizes > SHORT_WORD):
            whole = self.merge_long(parts[ends[i] + 1 - sizes[i]:ends[i] + 1].tolist())
            done.append((np.array(whole), np.full(len(whole), i)))
        parts, word = map(np.concatenate, zip(*done))
        ids = parts[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        stops = (4 * np.cumsum(np.bincount(chunk[word], minlength=len(chunks)))).tolist()
        return [ids[start:stop] for start, stop in zip([0, *stops], stops)]

    def merge(self, parts: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the parts of words, each of which has a number; returns what is left of both.

        A word's parts keep their order; words come in the order in which they are done.
        """
        done = [(parts[:0], word[:0])]
        ranks = self.ranks_at(np.arange(len(parts)), parts, word)
        while len(parts):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            # Of equal ranks in a word, the leftmost is merged.
            lowest = np.minimum.reduceat(ranks << 32 | np.arange(len(parts)), first)
            merging = lowest >> 32 < NO_RANK
            keep = np.repeat(merging, np.diff(first, append=len(parts)))
            done.append((parts[~keep], word[~keep]))
            at = lowest[merging] & 0xFFFFFFFF
            parts[at] = self.merged[lowest[merging] >> 32]
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            parts, word, ranks = parts[keep], word[keep], ranks[keep]
            for near in (at, at[at > 0] - 1):
                ranks[near] = self.ranks_at(near, parts, word)
        parts, word = map(np.concatenate, zip(*done))
        return parts, word

    def ranks_at(self, at: np.ndarray, parts: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The merge rank of each part at ``at`` with the next one of its word."""
        after = np.minimum(at + 1, len(parts) - 1)
        pair = parts[at] << 32 | parts[after]
        spot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[spot] == pair) & (word[at] == word[after]) & (at < after),
                        self.pair_ranks[spot], NO_RANK)

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, lowest rank and then leftmost first, through a heap."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.ranks[pair], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (pair := a << 32 | b) in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if (parts[at] is None or right == len(parts)
                    or self.ranks.get(parts[at] << 32 | parts[right]) != rank):
                continue  # one of the two parts has been merged since
            parts[at], parts[right] = int(self.merged[rank]), None
            after[at] = after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(parts):
                    pair = parts[left] << 32 | parts[after[left]]
                    if pair in self.ranks:
                        heapq.heappush(heap, (self.ranks[pair], left))
        return [p for p in parts if p is not None]


@lru_cache(maxsize=2)
def word_bpe(vocabulary: str) -> WordBpe:
    """One encoder for each vocabulary and worker process."""
    return WordBpe(vocabulary)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its token ids and the text they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts give no ids
    and an empty decoded text. Rows with a repeated or null doc_id are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for batch in batches:
            group = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
            first = np.flatnonzero(np.diff(group, prepend=-1))
            for at, rows in zip(first, np.diff(first, append=len(group))):
                part = batch.slice(at, rows)
                ids = bpe.encode(part.column("text").cast(pa.string()))
                stops = pa.array(ids.offsets.to_numpy() * 4)
                packed = pa.Array.from_buffers(pa.binary(), len(ids), [None, stops.buffers()[1], ids.values.buffers()[1]])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed, bpe.decode(ids)],
                                                 ["doc_id", "ids", "decoded"])

    texts = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    coded = StructType([texts.schema["doc_id"], StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
    return texts.mapInArrow(encode, coded)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and decoded text."""
    coded = encode_texts(docs, vocabulary)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document its number of tokens, their ids, and a digest of the text they decode to."""
    return encode_texts(docs, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token digests of every document under the word-level vocabulary."""
    return token_digests(read_table(spark, sf_dir, "documents"), read_vocabulary("word_bpe_49k.json"))
