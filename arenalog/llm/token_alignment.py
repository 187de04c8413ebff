"""Align the tokens that two tokenizers cut from the same text.

Tokens of both sides have byte offsets. Where a token of each side ends at the same byte, the text
can be cut, and the tokens between two neighbouring cuts form a group: the smallest pieces that
both tokenizers agree on. Cuts are found by divide and conquer: a common end near the middle is
looked up by bisection, and both halves are searched in the same way until none is left.

The first tokenizer (A) is a byte-level BPE given as ranks, the second (B) a sentencepiece model
with byte fallback. B puts a space before each text, so A gets one too.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalog.llm.storage import read_table, saved

RANKS_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How the byte-level vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Long texts are encoded by B in parts. Its tokens hold spaces at their start only, so a text may be
# cut before every run of spaces.
PART = re.compile(r".{1,16384} *[^ ]*", re.DOTALL)
# Texts are aligned together until they have so many characters.
PORTION_CHARS = 1 << 18
# A link is stored as one number: A's id times 2^15, and B's id.
B_BITS = 15

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>"
DIGESTS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"


class TokenizerPair:
    """Both tokenizers, and the number of bytes that each token stands for."""

    def __init__(self, ranks: bytes, pieces: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[list(tokens.values())] = [len(token) for token in tokens]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

    def encode_b(self, text: str) -> list[int]:
        """B's ids; the encoder puts the first space of each part back, but not before an empty one."""
        parts = [part[1:] for part in PART.findall(" " + text)]
        return [i for ids in self.b.encode(parts, num_threads=1) for i in ids or [self.b.piece_to_id("▁")]]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of A and B; none if the text is empty or a side doesn't keep its bytes."""
        b_ids = self.encode_b(text) if text else []
        if not b_ids or b"".join(map(self.b_bytes.__getitem__, b_ids)) != b" " + text.encode():
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        return (self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32), np.array(b_ids, np.int32))


@lru_cache(maxsize=1)
def tokenizer_pair(folder: str) -> TokenizerPair:
    with open(os.path.join(folder, RANKS_FILE), "rb") as ranks, open(os.path.join(folder, PIECES_FILE), "rb") as pieces:
        return TokenizerPair(ranks.read(), pieces.read())


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` holds too; both ascend and have the same last value.

    All intervals of one depth are searched at once. An interval is a run of ``a`` whose neighbours
    are common. Its search starts in the middle and widens to both sides, twice as far each time.
    """
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), found[0]
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        open_, near, width = np.arange(len(low)), 0, 1
        while len(open_):
            steps = np.arange(near, near + width)
            at = middle[open_, None] + np.stack([steps, -steps], axis=1).ravel()
            inside = (at >= low[open_, None]) & (at < high[open_, None])
            ends = a[np.where(inside, at, 0)]
            common = inside & (b[np.searchsorted(b, ends)] == ends)
            hit = common.any(axis=1)
            cut[open_[hit]] = at[hit, common[hit].argmax(axis=1)]
            near, width = near + width, width * 2
            open_ = open_[~hit & ((middle - near >= low)[open_] | (middle + near < high)[open_])]
        split = cut >= 0
        found.append(cut[split])
        low, high = (np.stack(ends, axis=1).ravel() for ends in
                     ((low[split], cut[split] + 1), (cut[split], high[split])))
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def portions(texts: list[str | None]) -> Iterator[slice]:
    """Runs of ``texts`` that are small enough to be aligned together."""
    start = chars = 0
    for at, text in enumerate(texts):
        chars += len(text or "")
        if chars >= PORTION_CHARS:
            yield slice(start, at + 1)
            start, chars = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``values`` as consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(values.astype(np.int32)))


def align_texts(pair: TokenizerPair, texts: list[str | None]) -> list[pa.Array]:
    """Columns a_ids, b_ids, a_ends and b_ends for the texts, which are aligned as one sequence."""
    ids = [pair.encode(text) for text in texts]
    a_counts, b_counts = (np.array([len(pair_[side]) for pair_ in ids]) for side in (0, 1))
    a_ids, b_ids = (np.concatenate([pair_[side] for pair_ in ids]) for side in (0, 1))
    a_after, b_after = np.cumsum(a_counts), np.cumsum(b_counts)
    a_cuts = b_cuts = np.zeros(0, np.int64)
    if len(a_ids):
        a_offsets, b_offsets = (np.cumsum(sizes, dtype=np.int32) for sizes in (pair.a_sizes[a_ids], pair.b_sizes[b_ids]))
        a_cuts = common_ends(a_offsets, b_offsets)
        b_cuts = np.searchsorted(b_offsets, a_offsets[a_cuts])
    text = np.searchsorted(a_after, a_cuts, side="right")
    groups = np.bincount(text, minlength=len(texts))
    return [lists(a_ids, a_counts), lists(b_ids, b_counts),
            lists(a_cuts + 1 - (a_after - a_counts)[text], groups), lists(b_cuts + 1 - (b_after - b_counts)[text], groups)]


def align_batches(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    pair = tokenizer_pair(folder)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for run in portions(texts):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[run], *align_texts(pair, texts[run])],
                                             ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])


def align_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the token ids of both tokenizers, and where groups end.

    Group k holds A's tokens from ``a_ends[k - 1]`` up to ``a_ends[k]``, and B's likewise. ``folder``
    holds the tokenizer files, on every machine. Texts that are null or empty, or that one side
    doesn't reproduce byte by byte, have no tokens and no groups. Repeated rows are aligned one by
    one.
    """
    return encodable(docs).mapInArrow(lambda batches: align_batches(batches, folder), ALIGNED)


def encodable(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def list_values(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values, sizes of the lists, and the number of values before each list."""
    bounds = column.offsets.to_numpy()
    return column.flatten().to_numpy(), np.diff(bounds), bounds[:-1] - bounds[0]


def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn batches of ``align_batches`` into those of ``digest_alignment``."""
    written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(1 << 16)], "S6")
    for batch in batches:
        (a_ids, a_counts, a_before), (b_ids, b_counts, b_before) = list_values(batch["a_ids"]), list_values(batch["b_ids"])
        (a_ends, groups, _), (b_ends, _, _) = list_values(batch["a_ends"]), list_values(batch["b_ends"])
        a_last = a_ends - 1 + np.repeat(a_before, groups)
        b_last = b_ends - 1 + np.repeat(b_before, groups)
        a_marked, b_marked = a_ids.copy(), b_ids.copy()
        a_marked[a_last] += 1 << 16
        b_marked[b_last] += 2 << 16
        # Each token moves behind the other side's tokens of all groups before it, A's before B's.
        merged = np.empty(len(a_ids) + len(b_ids), np.int32)
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        merged[np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a_marked
        merged[np.arange(len(b_ids)) + np.repeat(a_last + 1, b_sizes)] = b_marked
        sizes = a_counts + b_counts
        sums = [hashlib.sha256(written[merged[end - size:end]].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if size else ""
                for end, size in zip(np.cumsum(sizes), sizes)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x.astype(np.int64)) for x in (a_counts, b_counts, groups)), pa.array(sums, pa.string()),
             lists((a_ids[a_last] << B_BITS) | b_ids[b_last], groups)],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def digest_alignment(docs: DataFrame, folder: str) -> DataFrame:
    """Counts and a checksum of the groups of ``align_documents``, and the links between both sides.

    Groups are written as ``a1,a2|b1;a3|b2,b3``, in decimal ids. Their SHA-256 is '' without tokens.
    A link joins the two tokens that end together, the last ones of each group.
    """
    return encodable(docs).mapInArrow(lambda batches: digest_batches(align_batches(batches, folder)), DIGESTS)


def count_links(digests: DataFrame) -> DataFrame:
    """Per row of a stored table of ``digest_alignment``, how usual its links are in the whole table.

    ``count_sum`` adds up how often each link's id pair is linked anywhere; ``n_best`` counts links
    whose id pair is the most frequent of its B id.

    The counts are sent to all tasks. Their number doesn't grow with the texts: of two tokens that
    end together, one is the end of the other, which allows 324,300 pairs in these vocabularies.
    """
    pairs = digests.select(F.explode("links").alias("link")).groupBy("link").count()
    counted = pairs.orderBy("link").toArrow()
    links, counts = (counted[name].to_numpy().astype(np.int64) for name in ("link", "count"))
    highest = np.zeros(1 << B_BITS, np.int64)
    np.maximum.at(highest, links & ((1 << B_BITS) - 1), counts)
    best = counts == highest[links & ((1 << B_BITS) - 1)]
    shared = digests.sparkSession.sparkContext.broadcast((links, counts, best))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for batch in batches:
            column = batch["links"]
            at = np.searchsorted(links, column.flatten().to_numpy())
            bounds = column.offsets.to_numpy() - column.offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at])])[bounds]) for values in (best, counts)]
            kept = ["doc_id", "n_a", "n_b", "n_groups"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(np.diff(bounds).astype(np.int64)),
                 *(pa.array(x.astype(np.int64)) for x in sums), batch["groups_sha256"]],
                [*kept, "n_links", "n_best", "count_sum", "groups_sha256"])

    return digests.mapInArrow(rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                    "count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual its links between token ids are."""
    digests = digest_alignment(read_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return count_links(saved(digests, "token_links"))
