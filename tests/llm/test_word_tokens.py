"""Word tokens through a trie, and character classes, against the tokenizer library."""

import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from txnrisk.llm import bpe, prefix_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_ids_and_text_equal_the_library(spark, path, library):
    draw = random.Random(5)
    words = ["".join(draw.choices(letters, k=draw.randint(1, 25)))
             for letters in ("a", "ab", "aeinrst", ".!-", "日本é", "'s19") for _ in range(200)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(80)]
    texts += [None, "", " \n\t", "x" * 50_000, "Don't<|endoftext|>STOP <|startoftext|><|endoftext|>", "<|endoftext|>",
              "é É ΣΑΣ ᲉꟋ", "<| endoftext |>", *texts[:3]]
    docs = spark.createDataFrame([(i, x, b"z") for i, x in enumerate(texts)], "doc_id long, text string, ids binary")
    encoded = prefix_tokens.encode_documents(docs.repartition(3), path)
    rows = {r.doc_id: r for r in prefix_tokens.decode_documents(encoded, path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert rows[i].decoded == library.decode(want, skip_special_tokens=False)


def test_beginnings_that_words_share_are_encoded_once(path, monkeypatch):
    encoder, nodes = prefix_tokens.PrefixEncoder(path), []
    step = encoder.last_token
    monkeypatch.setattr(encoder, "last_token", lambda word, end, *rest: nodes.append(word[:end]) or step(word, end, *rest))
    encoder.encode([b"restless", b"rest", b"resting", b"rested"])
    inner = [x for x in nodes if x in (b"r", b"re", b"res")]
    assert len(inner) == 3


def test_every_character_is_encoded_as_by_the_library(path, library):
    """Also letters that are newer than Python's Unicode tables."""
    texts = [f"a{chr(c)}1{chr(c)}" for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(texts), 50_000):
        some = texts[at:at + 50_000]
        found = bpe.WordVocabulary.load(path).encode(some)
        for x, a, b in zip(library.encode_batch(some, add_special_tokens=False), found.bounds, found.bounds[1:]):
            assert x.ids == found.ids[a:b].tolist()


def test_empty_tables_and_null_ids(spark, path):
    docs = spark.createDataFrame([(None, "a b", None)], "doc_id long, text string, decoded string")
    assert [(r.doc_id, len(r.ids)) for r in prefix_tokens.encode_documents(docs, path).collect()] == [(None, 8)]
    empty = prefix_tokens.encode_documents(docs.limit(0), path)
    assert prefix_tokens.decode_documents(empty, path).count() == 0
