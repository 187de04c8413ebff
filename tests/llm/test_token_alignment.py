"""Token alignment against a plain search of common ends, on texts made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from arenalog.llm import token_alignment
from arenalog.llm.storage import saved

TEXTS = [None, "", " ", "Hello  world \n", "<|endoftext|> <s>", "café 日本語 \U0001f600\U0001f600 مرحبا",
         "holds ▁ itself", "x" * 20000, "Unbelievable antidisestablishmentarianism! " * 500, "a" + " " * 40000 + "b   " * 9000, " \t tab", "twice", "twice"]


def byte_of_symbol():
    """The byte that each letter of the byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def plain_alignment(texts):
    folder, symbols = os.environ["TOKENIZER_DIR"], byte_of_symbol()
    assert set(symbols) == set(ByteLevel.alphabet())
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligned = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            aligned.append(([], [], []))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        groups, at_a, at_b = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to_a, to_b = a_ends.index(end, at_a) + 1, b_ends.index(end, at_b) + 1
            groups.append((a[at_a:to_a], b[at_b:to_b]))
            at_a, at_b = to_a, to_b
        aligned.append((a, b, groups))
    return aligned


def test_alignment_of_documents(spark):
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(TEXTS)], "doc_id long, text string, links int")
    folder = os.environ["TOKENIZER_DIR"]
    digests = lambda rows: saved(token_alignment.digest_alignment(rows, folder), "test")
    found = {r["doc_id"]: r for r in token_alignment.count_links(digests(docs)).collect()}
    expected = plain_alignment(TEXTS)
    for r in token_alignment.align_documents(docs, folder).collect():
        a, b, groups = expected[r["doc_id"]]
        assert (r["a_ids"], r["b_ids"]) == (a, b)
        assert [(a[i:j], b[k:l]) for i, j, k, l in zip([0, *r["a_ends"]], r["a_ends"], [0, *r["b_ends"]], r["b_ends"])] == groups
    links = Counter((a[-1], b[-1]) for _, _, groups in expected for a, b in groups)
    highest = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    for i, (a, b, groups) in enumerate(expected):
        own = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert tuple(found[i])[1:] == (
            len(a), len(b), len(groups), len(own), sum(links[p] == highest[p[1]] for p in own), sum(links[p] for p in own),
            hashlib.sha256(text.encode()).hexdigest() if groups else ""), TEXTS[i]
    assert found[6]["n_a"] == 0 and found[8]["n_groups"] > 500 and found[9]["n_b"] > 9000
    assert token_alignment.count_links(digests(docs.limit(0))).count() == 0


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_common_ends(a, b):
    a, b = np.array(sorted(a | {301})), np.array(sorted(b | {301}))
    assert token_alignment.common_ends(a, b).tolist() == np.flatnonzero(np.isin(a, b)).tolist()
