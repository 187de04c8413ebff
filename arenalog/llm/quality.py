"""Text quality by a convolutional network over bytes.

The text's bytes, each mapped to a few learned numbers, are read in overlapping chunks from the
first to the last. Learned filters answer to every chunk, each filter's strongest answer in the
whole text counts, and these maxima are combined into one probability. The network is small
and written in numpy; tasks score texts independently.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalog.llm.storage import read_table, utf8

STEP = 8  # a chunk is two steps long and starts one step after the chunk before it
CODE = 8  # learned numbers per byte
FILTERS = 32
# Steps whose answers are computed at once, to bound a task's memory on very long texts.
STEPS_AT_ONCE = 1 << 16

# Labelled texts to learn from, at most, for each label; longer texts are left to others.
TEXTS_PER_LABEL = 1500
LONGEST_LEARNED = 1 << 16
EPOCHS = 12
BATCH = 32
RATE = 0.004


@dataclass
class ByteNetwork:
    code: np.ndarray      # byte -> CODE numbers
    filters: np.ndarray   # (2 * STEP * CODE, FILTERS)
    bias: np.ndarray      # (FILTERS,)
    weight: np.ndarray    # (FILTERS,)
    offset: np.ndarray    # (1,)

    def steps(self, text: bytes) -> np.ndarray:
        """The text's bytes in rows of one step, with zeros after the end."""
        rows = max(2, -(-len(text) // STEP) + 1)
        return np.frombuffer(text.ljust(rows * STEP, b"\0"), np.uint8).reshape(rows, STEP)

    def answers(self, steps: np.ndarray) -> np.ndarray:
        """Each filter's answer to each chunk of two steps."""
        coded = self.code[steps].reshape(len(steps), STEP * CODE)
        half = STEP * CODE
        return coded[:-1] @ self.filters[:half] + coded[1:] @ self.filters[half:]

    def strongest(self, text: bytes) -> np.ndarray:
        steps = self.steps(text)
        return np.max([self.answers(steps[at:at + STEPS_AT_ONCE + 1]).max(axis=0)
                       for at in range(0, len(steps) - 1, STEPS_AT_ONCE)], axis=0)

    def score(self, text: bytes) -> float:
        """The probability of label 1."""
        hidden = np.maximum(self.strongest(text) + self.bias, 0)
        return float(1 / (1 + np.exp(-np.clip(hidden @ self.weight + self.offset[0], -30, 30))))

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """The mean gradient of the log loss; only the strongest chunks have one."""
        found = [np.zeros_like(getattr(self, f.name)) for f in fields(self)]
        code, filters, bias, weight, offset = found
        for text, label in zip(texts, labels):
            steps = self.steps(text)
            answers = self.answers(steps)
            best = answers.argmax(axis=0)
            hidden = np.maximum(answers[best, np.arange(FILTERS)] + self.bias, 0)
            wrong = 1 / (1 + np.exp(-np.clip(hidden @ self.weight + self.offset[0], -30, 30))) - label
            weight += wrong * hidden
            offset += wrong
            back = wrong * self.weight * (hidden > 0)
            bias += back
            chunks = np.concatenate([steps[best], steps[best + 1]], axis=1)
            filters += self.code[chunks].reshape(FILTERS, -1).T * back
            np.add.at(code, chunks, (self.filters * back).T.reshape(FILTERS, 2 * STEP, CODE))
        return [g / len(texts) for g in found]


def train(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> ByteNetwork:
    """Fit a network by stochastic gradient descent with Adam steps.

    Without texts, every score is one half.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = ByteNetwork(draw(256, CODE, scale=0.5), draw(2 * STEP * CODE, FILTERS, scale=0.1),
                      np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), np.zeros(1, np.float32))
    if not texts:
        return net
    net.weight = draw(FILTERS, scale=0.2)
    mean = [np.zeros_like(getattr(net, f.name)) for f in fields(net)]
    square = [m.copy() for m in mean]
    step, steps = 0, EPOCHS * -(-len(texts) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            for i, (field, g) in enumerate(zip(fields(net), net.gradients([texts[c] for c in chosen], labels[chosen]))):
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.01 * (g * g - square[i])
                change = mean[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-6)
                setattr(net, field.name, getattr(net, field.name) - np.float32(rate) * change.astype(np.float32))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Learn from labelled texts: ``labels`` (doc_id, quality 0 or 1) picks them from ``docs``.

    At most ``TEXTS_PER_LABEL`` texts of each label are drawn, by a hash of doc_id, so the
    number that reaches the driver is bounded. Labels that are null or have no text are ignored.
    """
    drawn = [labels.where(F.col("quality") == label).select("doc_id", "quality").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_LABEL) for label in (0, 1)]
    texts = docs.select("doc_id", utf8(F.col("text")).alias("text")).where(F.octet_length("text") <= LONGEST_LEARNED)
    rows = sorted(texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").collect(),
                  key=lambda r: (r["doc_id"], r["text"]))
    return train([bytes(r["text"]) for r in rows], np.array([r["quality"] for r in rows], np.float32))


def quality_score(net: ByteNetwork, text: Column) -> Column:
    """The probability that a text is of good quality; null texts score as empty ones."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return score(utf8(text))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept out of learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and prediction of every document, learned from the labels not held out."""
    docs = read_table(spark, sf_dir, "documents")
    net = fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(net, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a network learned from ``labels`` does not reject."""
    net = fit_quality(docs, labels)
    return docs.where(quality_score(net, F.col("text")) >= 0.5)
