"""Tokenizing, fingerprinting and packing against the tokenizer libraries and plain Python."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from txnrisk.llm import bpe, byte_tokens, fingerprints, packing, token_counts

SCHEMA = "doc_id long, text string, _group int, block string"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Made up for the tests: odd spacing, signs, long runs and special strings.
TEXTS = ["The cat's mat, isn't it? We'LL see'll", "", None, " \n\n  x  \t", "a" * 5000, "ab" * 3000 + "-" * 999,
         "Größe ΣΑΣ é é 2² ½ 一二", "<|endoftext|> and <|startoftext|>x", "same text", "same text", "'s''s 't5",
         "word " * 9000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, x, None, "z") for i, x in enumerate(TEXTS)], SCHEMA)


def test_token_counts_equal_the_library(docs, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))


def test_byte_tokens_equal_the_library_and_decode_to_the_text(docs, folder):
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    ranks = {b: r for r, b in bpe.ByteVocabulary(path).piece.items()}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in byte_tokens.decode_documents(byte_tokens.encode_documents(docs, path), path).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_sequences_are_gapless_and_hold_every_piece(docs, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library, places = Tokenizer.from_file(path), defaultdict(list)
    for row in packing.pack_documents(docs, path, size=512).collect():
        ids = [*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        part = np.array(ids[row.start:row.start + row.length], "<u4")
        assert len(part) == row.length and zlib.crc32(part.tobytes()) == row.ids_crc32
        places[row.sequence_id].append((row.offset, row.length))
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 512


def test_packing_finds_exact_complements():
    counts = np.zeros(101, np.int64)
    counts[[50, 30, 20, 60, 15, 25]] = [1000, 500, 500, 7, 7, 7]
    plans = packing.plan_sequences(counts)
    assert all(sum(parts) == 100 for parts, _ in plans)
    assert sum(times for _, times in plans) * 100 == (counts * np.arange(101)).sum()


def test_fingerprints_share_a_gram_of_every_long_enough_match(spark):
    rng = np.random.default_rng(1)
    word = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    common = word(fingerprints.GRAM + fingerprints.WINDOW - 1)
    rows = spark.createDataFrame([(i, word(60) + common + word(int(n))) for i, n in enumerate(rng.integers(0, 200, 20))],
                                 "doc_id long, text string")
    found = [{r.fingerprint[i:i + 8] for i in range(0, len(r.fingerprint), 8)}
             for r in fingerprints.fingerprint_documents(rows).collect()]
    assert all(a & b for a in found for b in found)


@pytest.mark.parametrize("ranges", [1, 5])
def test_each_document_is_compared_with_the_next(docs, ranges):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs, ranges).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    for i, row in rows.items():
        text, after = TEXTS[i] or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_next <= 1 and (row.near_next == 1 or text != after)
    assert rows[8].fingerprint == rows[9].fingerprint


def test_empty_tables_give_no_rows(docs, folder):
    none, path = docs.limit(0), os.path.join(folder, "word_bpe_49k.json")
    assert token_counts.count_tokens(none, path).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert fingerprints.compare_with_next(none, 3).count() == 0
