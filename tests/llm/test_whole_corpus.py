"""Operators and the corpus pipeline on whole tables, against plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from arenalog.llm import licences, urls, word_bpe

# Phrases of the licence scan with their labels, and rules of the url filter.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
         ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r["doc_id"]: (r["text"] or "").translate(UPPER)
            for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def test_licence_phrases(spark, sf0001, texts):
    found = {r["doc_id"]: r for r in licences.document_licences(spark, sf0001).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        labels = [label for phrase, label in PHRASES.items() for start in range(len(words))
                  if words[start:start + len(phrase.split())] == phrase.split()]
        row = found[doc_id]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words), len(labels), ",".join(sorted(set(labels))))


def test_url_rules(spark, sf0001):
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    found = urls.page_verdicts(spark, sf0001).collect()
    assert {r["page_id"] for r in found} == pages.keys()
    for row in found:
        host, path = re.match(r"([^/?#]*)([^?#]*)", (pages[row["page_id"]] or "").partition("://")[2], re.S).groups()
        host = host.translate(UPPER)
        fitting = [(len(h + p), h + p, verdict) for (h, p), verdict in RULES.items()
                   if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (row["host"], row["path"]) == (host, path)
        if fitting:
            assert (row["rule"], row["verdict"]) == max(fitting)[1:]
        else:
            assert row["rule"] is None and row["verdict"] in ("allow", "block")


def test_pipeline_stages(spark, sf0001):
    """Every stage works on what the one before kept, and the ids are those of the mixed texts."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > 0
    tokenizer = Tokenizer.from_str(word_bpe.read_vocabulary("word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    wanted = Counter((r["doc_id"], np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, "<u4").tobytes())
                     for r in docs.collect())
    encoded = corpus_pipeline.encode(spark, docs, sf0001)
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in encoded.collect()) == wanted
