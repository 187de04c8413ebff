"""Licence scan: find licence phrases and notices in whole texts.

The templates are indexed by position, and only their rarest words are looked up. A word's
rarity comes from the scanned corpus: one pass counts in how many texts each licence word
stands. In the second pass, every place of a rare word proposes the places where the
templates that hold it would start, by relative position. Proposals from several words of a
template meet at one start. A proposal counts once the template's key phrases stand there
word for word and enough of the notice's weight does.

A phrase is found wherever its words stand consecutively, because its rarest word stands in
each of its places.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalog.llm.storage import read_table, utf8

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual licence notices: label, notice, and the phrase that a place must hold word for word.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted", "redistribution and use in source and binary forms"),
    ("gpl", "this work is licensed under the gnu general public license", "gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms "
            "of the gnu general public license", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial license",
     "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license",
     "creative commons attribution sharealike"),
    ("cc-by", "licensed under a creative commons attribution license",
     "creative commons attribution license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("proprietary", "all rights reserved", "all rights reserved"),
]

# A notice needs this share of its words' weight in place, and is looked up by so many words.
NOTICE_SHARE = 0.7
NOTICE_ANCHORS = 3

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    key: tuple[bytes, ...]
    key_at: int
    base: bool


def template(label: str, text: str, key: str, base: bool) -> Template:
    words, phrase = tuple(text.encode().split()), tuple(key.encode().split())
    key_at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
    return Template(label, words, phrase, key_at, base)


def templates() -> list[Template]:
    """The phrases, each its own key phrase, and then the notices."""
    return ([template(label, phrase, phrase, True) for phrase, label in PHRASES.items()]
            + [template(label, notice, key, False) for label, notice, key in NOTICES])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def holds(words: list[bytes], start: int, phrase: tuple[bytes, ...]) -> bool:
    return start >= 0 and tuple(words[start:start + len(phrase)]) == phrase


class LicenceIndex:
    """Positional postings of each template's rarest words."""

    def __init__(self, texts_with: dict[bytes, int], texts: int):
        self.templates = templates()
        self.weight = {w: math.log((texts + 1) / (texts_with.get(w, 0) + 0.5))
                       for t in self.templates for w in t.words}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(self.templates):
            places = sorted(range(len(template.words)),
                            key=lambda i: (-self.weight[template.words[i]], i))
            for place in places[:1 if template.base else NOTICE_ANCHORS]:
                self.postings[template.words[place]].append((number, place))
        self.rare = frozenset(self.postings)

    def scan(self, text: bytes) -> tuple:
        """The columns of ``RESULT`` for one text."""
        words = words_of(text)
        here = self.rare.intersection(words)
        if not here:
            return len(words), 0, None, None, "", "", 0.0
        proposed = {(number, at - place) for at, word in enumerate(words) if word in here
                    for number, place in self.postings[word]}
        starts, base, labels, score = [], set(), set(), 0.0
        for number, start in proposed:
            template = self.templates[number]
            share = self.share(words, start, template)
            if not share:
                continue
            labels.add(template.label)
            score = max(score, share)
            if template.base:
                starts.append(start)
                base.add(template.label)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score)

    def share(self, words: list[bytes], start: int, template: Template) -> float:
        """The share of the template's weight in place at ``start``; 0 if that is no match."""
        if not holds(words, start + template.key_at, template.key):
            return 0.0
        total = sum(self.weight[w] for w in template.words)
        found = sum(self.weight[w] for i, w in enumerate(template.words)
                    if 0 <= start + i < len(words) and words[start + i] == w)
        return found / total if found >= NOTICE_SHARE * total else 0.0


def texts_with_word(docs: DataFrame) -> tuple[dict[bytes, int], int]:
    """In how many texts each licence word stands, and the number of texts.

    The counts that reach the driver are as many as the templates have words.
    """
    vocabulary = frozenset(w for t in templates() for w in t.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(vocabulary.intersection(words_of(text)))
                counts[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = (docs.select(utf8(F.col("text")).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    found = {bytes(r["word"]): r["n"] for r in rows}
    return found, found.pop(b"", 0)


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its licence phrases, labels and a score.

    ``score`` is the largest share of a template's weight found in place: 1 for a whole
    phrase, 0 without a match. Null and empty texts have no words and no labels (empty text).
    Rows with a repeated or null doc_id are scanned like any other.
    """
    index = LicenceIndex(*texts_with_word(docs))

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([index.scan(t) for t in texts], columns=[c.split()[0] for c in RESULT.split(", ")])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scan(utf8(F.col("text"))).alias("found")).select("doc_id", "found.*")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
