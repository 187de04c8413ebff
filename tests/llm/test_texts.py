"""Text operators against plain Python, on rows made up for the tests."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from arenalog.llm import  licences, mixing, quality, simhash, token_files, word_bpe

ODD = [(1, None, None), (2, "", "a"), (3, "  \n", "a"), (4, "under the MIT license, Under the mit license", "b"),
       (4, "under the MIT license, Under the mit license", "b"), (None, "CC BY-NC text", None),
       (6, "long " * 30000, "b"), (7, "x" * 5000, "b"), (8, "ÉCOLE <|endoftext|> ΟΔΟΣ it's 12 😀 é", "a")]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use for results.
    return spark.createDataFrame([(i, t, s, 1, "x") for i, t, s in ODD],
                                 "doc_id long, text string, source string, score int, row string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_licences(docs, no_docs):
    found = {r["doc_id"]: r for r in licences.scan_licences(docs).collect()}
    assert (found[4]["n_base"], found[4]["first_word"], found[4]["last_word"]) == (2, 0, 4)
    assert found[None]["base_labels"] == "cc-by-nc"
    assert (found[1]["n_words"], found[1]["labels"], found[1]["first_word"]) == (0, "", None)
    assert licences.scan_licences(no_docs).count() == 0


# Usual wordings of licence notices, amid text made up for the test.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal"),
    ("mit", "Released under the MIT License."), ("mit", "This project is licensed under the MIT license."),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"),
    ("gpl", "This work is licensed under the GNU General Public License."),
    ("gpl", "This program is licensed under the GNU General Public License v3."),
    ("gpl", "Frob is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published"),
    ("lgpl", "Licensed under the GNU Lesser General Public License."),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"), ("cc-by-sa", "Licensed under CC BY-SA 3.0"),
    ("cc-by-sa", "available under the Creative Commons Attribution-ShareAlike License"),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("proprietary", "All rights reserved."), ("proprietary", "Copyright 2020 Name. All rights reserved."),
    ("proprietary", "Copyright all rights reserved"),
]


def test_notices_where_their_common_words_are_frequent():
    common = "a all and any are by can copy code form forms free in is it of or program public source terms this to " \
             "the under use with without work 0 2 4 v".encode().split()
    index = licences.LicenceIndex({w: 9000 for w in common}, 10000)
    missed = [text for label, text in NOTICES if label not in index.scan(f"Some words. {text} More.".encode())[5].split(",")]
    assert missed == []


def test_encoding_equals_the_library(docs, no_docs, spark, tmp_path):
    vocabulary = word_bpe.read_vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    expected = sorted((i or 0, np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes())
                      for i, t, _ in ODD)
    coded = word_bpe.encode_texts(docs, vocabulary).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["ids"])) for r in coded) == expected
    assert word_bpe.encode_texts(no_docs, vocabulary).count() == 0
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, vocabulary, path)
    index = token_files.token_index(spark, path).orderBy("start").collect()
    assert [r["n_tokens"] for r in index] == [len(b) // 4 + 1 for _, b in expected]
    assert token_files.read_token_files(spark, path, [6]).count() == 1


def test_long_words_merge_like_short_ones():
    bpe = word_bpe.word_bpe(word_bpe.read_vocabulary("word_bpe_49k.json"))
    draw = random.Random(1)
    for _ in range(200):
        word = np.array([ord(draw.choice("theandig")) for _ in range(40)])
        parts = np.append(bpe.inner[word[:-1]], bpe.last[word[-1]])
        assert bpe.merge_long(parts.tolist()) == bpe.merge(parts, np.zeros(40, int))[0].tolist()


def test_fingerprints_link_at_three_bits():
    draw = random.Random(2)
    centres = [draw.getrandbits(64) for _ in range(40)]
    near = [c ^ sum(1 << b for b in draw.sample(range(64), n)) for c in centres for n in (1, 2, 3, 4)]
    near += [c ^ 0b111 << 20 for c in centres]  # all three bits in one quarter
    prints = np.unique(np.array(centres + near, np.uint64)).view(np.int64)
    rows = []
    for quarter in range(4):
        outside = ((1 << 64) - 1) ^ (0xFFFF << 16 * quarter)
        for flip in [0, *(1 << b for b in range(64) if outside >> b & 1)]:
            rows += [((int(p) & (1 << 64) - 1 ^ flip) & outside, quarter, int(p)) for p in prints]
    rows.sort()
    variant, quarter, found = (np.array(c, t).view(np.int64) if t == np.uint64 else np.array(c, t)
                               for c, t in zip(zip(*rows), (np.uint64, np.int64, np.int64)))
    from arenalog.llm.components import spanning_links
    root = dict(zip(*map(np.ndarray.tolist, spanning_links(*simhash.links_at(variant, quarter, found)))))
    group = np.array([root.get(p, p) for p in prints.tolist()])
    label, close = prints.copy(), np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= 3
    for _ in range(50):
        label = np.where(close, label, np.iinfo(np.int64).max).min(axis=1)
    assert (group == label).all()


def test_near_duplicates(docs, no_docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 3, 3).collect()}
    assert [found[i]["component_id"] for i in (1, 2, 3)] == [1, 1, 1]
    assert found[1]["fingerprint"] == "0" * 16
    kept = simhash.keep_one_of_each(docs, 3, 3)
    assert kept.columns == docs.columns and kept.where("doc_id = 4").count() == 1
    assert simhash.near_duplicates(no_docs, 3, 3).count() == 0


def test_mix(docs, no_docs):
    found = mixing.mix_shares(docs).collect()
    assert len(found) == len(ODD) and all(r["taken"] <= 2 * r["size"] for r in found)
    assert sorted(found, key=str) == sorted(mixing.mix_shares(docs).collect(), key=str)
    mixed = {r["doc_id"]: r["text"] for r in mixing.mix_documents(docs).collect()}
    taken = {r["doc_id"]: r["taken"] for r in found}
    assert len(mixed[6].split()) == taken[6]
    assert mixing.mix_shares(no_docs).count() == 0


def test_quality_on_held_out_texts():
    draw = random.Random(3)
    words = lambda: ["".join(draw.choice("etaoinsh") for _ in range(5)) for _ in range(60)]
    texts = [(" ".join(words()) if i % 2 else "!! ".join(words())).encode() for i in range(400)]
    labels = np.array([i % 2 for i in range(400)], np.float32)
    net = quality.train(texts[:300], labels[:300])
    right = [(net.score(t) >= 0.5) == bool(label) for t, label in zip(texts[300:], labels[300:])]
    assert np.mean(right) > 0.95 and 0 <= net.score(b"") <= 1
