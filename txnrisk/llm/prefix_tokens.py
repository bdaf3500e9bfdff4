"""Word-level BPE through a trie: words that begin alike are encoded once as far as they agree.

The encoding of a word's first letters is fixed by its last token: what is
left before that token is a shorter beginning with a last token of its own.
So a walk through the trie of all distinct words needs one token per node, and
a word's ids are read off by stepping back from token to token.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, ragged

NEVER = 1 << 62
#: Last bytes by which the tokens that can end a beginning are looked up.
ENDING = 4
#: Pairs of neighbouring tokens that a worker keeps in mind.
PAIRS = 1 << 18


class PrefixEncoder:
    """Last tokens of word beginnings, for a lower-case BPE with an end mark (a ``tokenizers`` file)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, mark = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        byte_of = {letter: bytes([b]) for b, letter in enumerate(bpe.byte_letters())}
        #: Tokens inside words and at their end by their bytes.
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for name, token in vocab.items():
            ends = name.endswith(mark)
            (self.final if ends else self.inner)[b"".join(map(byte_of.__getitem__, name.removesuffix(mark)))] = token
        #: Sizes of the tokens that agree with the last bytes, the longest first.
        self.size = {token: len(letters) for kind in (self.inner, self.final) for letters, token in kind.items()}
        self.inner_sizes, self.final_sizes = self._sizes(self.inner), self._sizes(self.final)
        self.rank, self.halves = {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[vocab[a], vocab[b]] = rank
            self.halves[vocab[a + b]] = (vocab[a], vocab[b], rank)
        self.apart = functools.lru_cache(PAIRS)(self.stay_apart)
        self.text = {token: name for name, token in vocab.items()}
        #: Ids of the special tokens by how they are written.
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.text.update((token, name) for name, token in self.special.items())

    @classmethod
    @functools.cache
    def load(cls, path: str) -> PrefixEncoder:
        """Read once per Python worker."""
        return cls(path)

    @staticmethod
    def _sizes(tokens: dict[bytes, int]) -> dict[bytes, list[int]]:
        found: dict[bytes, set[int]] = {}
        for token in tokens:
            found.setdefault(token[-ENDING:], set()).add(len(token))
        for ending, sizes in found.items():
            sizes.update(k for k in range(1, len(ending)) if ending[-k:] in tokens)
        return {ending: sorted(sizes, reverse=True) for ending, sizes in found.items()}

    def growth(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that stand at one edge of a token while it is merged, each with the rank that ends it."""
        steps, until = [], NEVER
        while True:
            steps.append((token, until))
            if token not in self.halves:
                return steps[::-1]
            *halves, until = self.halves[token]
            token = halves[side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the letters of both tokens together gives these two tokens.

        Both are merged in the order of ranks; they fail to appear if the
        symbols at their border merge first. Of equal pairs the leftmost does.
        """
        a, b = self.growth(left, 1), self.growth(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            border = self.rank.get((x, y), NEVER)
            if border < x_until and border <= y_until and border < NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def last_token(self, word: bytes, end: int, path: list[int], tokens: dict[bytes, int],
                   sizes: dict[bytes, list[int]]) -> int:
        """The last token of the first ``end`` letters; ``path`` has those of all shorter beginnings."""
        ending = word[max(0, end - ENDING):end]
        while ending not in sizes:
            ending = ending[1:]
        for size in sizes[ending]:
            token = tokens.get(word[end - size:end]) if size <= end else None
            if token is not None and (size == end or self.apart(path[end - size], token)):
                return token
        raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each distinct non-empty word.

        In sorted order the words are the leaves of their trie, depth first.
        ``path`` holds the last token at every node from the root to the
        current one, so nodes that words share are visited once.
        """
        found: list[list[int]] = [[]] * len(words)
        path, before, size_of = [-1], b"", self.size
        for n in sorted(range(len(words)), key=words.__getitem__):
            word = words[n]
            same, most = 0, min(len(path), len(word)) - 1
            while same < most and word[same] == before[same]:
                same += 1
            del path[same + 1:]
            for end in range(same + 1, len(word)):
                path.append(self.last_token(word, end, path, self.inner, self.inner_sizes))
            ids, end = [self.last_token(word, len(word), path, self.final, self.final_sizes)], len(word)
            while end := end - size_of[ids[-1]]:
                ids.append(path[end])
            ids.reverse()
            found[n], before = ids, word
        return found


class DistinctWords:
    """Numbers for the words of many texts."""

    def __init__(self) -> None:
        self.words: dict[bytes, int] = {}

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word numbers in text order, each text's bounds in them)."""
        data, bounds = ragged.byte_view(pa.array([bpe.normalise(x) for x in texts], pa.large_string()))
        start, end = ragged.pieces(data, bounds, keep_spaces=False)
        codes, first = ragged.distinct(ragged.span_hashes(data, start, end))
        raw, known = data.tobytes(), self.words
        numbers = [known.setdefault(raw[a:b], len(known)) for a, b in zip(start[first].tolist(), end[first].tolist())]
        return np.array(numbers, np.int64)[codes], np.searchsorted(start, bounds)


def cut_at(texts: list[str], special: dict[str, int]) -> tuple[list[str], list[int], list[int]]:
    """(texts cut at special tokens written out in them, number of the text each part is of, token after each part or -1)."""
    parts, owner, after = [], [], []
    for n, text in enumerate(texts):
        while "<|" in text and (hit := min(((text.find(s), s) for s in special if s in text), default=None)):
            parts.append(text[:hit[0]])
            owner.append(n)
            after.append(special[hit[1]])
            text = text[hit[0] + len(hit[1]):]
        parts.append(text)
        owner.append(n)
        after.append(-1)
    return parts, owner, after


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) with the token ids of each whole text as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a ``tokenizers`` file with word-end BPE.
    The distinct words of an Arrow batch share one trie. Special tokens
    written out in a text become their id.

    A null or empty text has no ids (an empty value, not null). Repeated rows
    are encoded one by one, a null id stays null, other columns are not read.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder.load(vocabulary)
        for batch in batches:
            words, held = DistinctWords(), []
            for rows in ragged.chunks([batch]):
                parts, owner, after = cut_at(pc.fill_null(rows.column("text"), "").to_pylist(), encoder.special)
                codes, bounds = words.number(parts)
                held.append((rows.column("doc_id"), codes.astype(np.uint32), bounds, np.array(owner), np.array(after)))
            found = encoder.encode(list(words.words))
            # Special tokens follow the words, one entry each.
            found += [[t] for t in encoder.special.values()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((t for ids in found for t in ids), "<u4", int(sizes.sum()))
            place = {t: len(words.words) + k for k, t in enumerate(encoder.special.values())}
            for ids, codes, bounds, owner, after in held:
                cut = np.flatnonzero(after >= 0)
                codes = np.insert(codes.astype(np.int64), bounds[cut + 1], [place[t] for t in after[cut].tolist()])
                bounds = bounds + np.concatenate([[0], np.cumsum(after >= 0)])
                total = np.concatenate([[0], np.cumsum(sizes[codes])])[bounds]
                raw = flat[ragged.ragged_index((np.cumsum(sizes) - sizes)[codes], sizes[codes])].tobytes()
                first = np.searchsorted(owner, np.arange(len(ids) + 1))
                ends = (4 * total[first]).tolist()
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with its tokens joined by blanks as ``decoded``, end marks kept; null ids give null."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = PrefixEncoder.load(vocabulary).text
        for rows in ragged.chunks(batches, "ids"):
            texts = [None if ids is None else " ".join(map(text.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in rows.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                             [*rows.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded string")


def word_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document with digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return decode_documents(encoded, path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
