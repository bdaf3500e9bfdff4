"""Byte-pair merging of many words at once, and the vocabularies it reads.

The words are one ragged array of symbols. Each round finds every word's
lowest-ranked pair and merges it in all words together; a word leaves when
none of its pairs can merge.
"""

from __future__ import annotations

import base64
import dataclasses
import functools
import json
import unicodedata

import numpy as np
from tokenizers import normalizers

from txnrisk.llm import ragged

NEVER = np.int32(2**31 - 1)


@dataclasses.dataclass
class Merges:
    """Ranks of symbol pairs in a hash table with open addressing."""

    keys: np.ndarray
    ranks: np.ndarray
    #: Symbol that a rank's merge gives, and whether all of its pairs may merge at once.
    product: np.ndarray
    at_once: np.ndarray

    @classmethod
    def build(cls, left: np.ndarray, right: np.ndarray, rank: np.ndarray, product: np.ndarray) -> Merges:
        """``product`` is indexed by rank.

        Merging all places of a pair together equals merging them from the
        left one by one, unless the new symbol has a pair of a lower rank;
        such pairs merge one place a round.
        """
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        bits = max(8, int(np.ceil(np.log2(len(key) * 4))))
        keys, ranks = np.full(1 << bits, ~np.uint64(0)), np.full(1 << bits, NEVER)
        slot, left_over = cls._slot(key, bits), np.arange(len(key))
        while len(left_over):
            free = keys[slot[left_over]] == ~np.uint64(0)
            keys[slot[left_over[free]]] = key[left_over[free]]
            placed = keys[slot[left_over]] == key[left_over]
            ranks[slot[left_over[placed]]] = rank[left_over[placed]]
            left_over = left_over[~placed]
            slot[left_over] = (slot[left_over] + 1) & ((1 << bits) - 1)
        lowest = np.full(int(max(left.max(), right.max(), product.max())) + 1, NEVER)
        np.minimum.at(lowest, left, rank)
        np.minimum.at(lowest, right, rank)
        return cls(keys, ranks, product, lowest[product] > np.arange(len(product)))

    @staticmethod
    def _slot(key: np.ndarray, bits: int) -> np.ndarray:
        return ((key ^ key >> np.uint64(29)) * ragged.MULTIPLIER >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NEVER if it does not merge."""
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self._slot(key, len(self.keys).bit_length() - 1)
        there = self.keys[slot]
        found = np.where(there == key, self.ranks[slot], NEVER)
        open_ = np.flatnonzero((there != key) & (there != ~np.uint64(0)))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[open_]]
            hit = there == key[open_]
            found[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (there != ~np.uint64(0))]
        return found

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of ``sizes`` symbols each; returns their final symbols and sizes.

        Every size is at least 1.
        """
        done, word = [], np.repeat(np.arange(len(sizes)), sizes)
        while len(symbols):
            rank = np.full(len(symbols), NEVER)
            pair = word[1:] == word[:-1]
            rank[:-1][pair] = self.find(symbols[:-1][pair], symbols[1:][pair])
            first = np.flatnonzero(np.concatenate([[True], ~pair]))
            count = np.diff(np.append(first, len(symbols)))
            lowest = np.minimum.reduceat(rank, first)
            ended = np.repeat(lowest == NEVER, count)
            if ended.any():
                done.append((word[ended], symbols[ended]))
                keep = ~ended
                symbols, word, rank = symbols[keep], word[keep], rank[keep]
                count, lowest = count[lowest != NEVER], lowest[lowest != NEVER]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, count))
            # In a run of equal symbols, or where only the leftmost place may merge, skip places.
            near = np.concatenate([[False], np.diff(hit) == 1])
            if near.any():
                run = np.maximum.accumulate(np.where(near, 0, np.arange(len(hit))))
                hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            again = np.concatenate([[False], word[hit[1:]] == word[hit[:-1]]])
            hit = hit[~again | self.at_once[rank[hit]]]
            symbols = symbols.copy()
            symbols[hit] = self.product[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return symbols, sizes
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(sizes))


@dataclasses.dataclass
class Encoded:
    """Token ids of a chunk of texts, in order, and where each text's ids begin."""

    ids: np.ndarray
    bounds: np.ndarray


def _spread(codes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of each word in text order."""
    return ids[ragged.ragged_index((np.cumsum(sizes) - sizes)[codes], sizes[codes])]


class WordVocabulary:
    """Lower-case BPE whose last symbol of a word carries an end mark (a ``tokenizers`` file)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in spec["model"]["merges"]]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.merges = Merges.build(
            np.array([vocab[a] for a, _ in pairs]), np.array([vocab[b] for _, b in pairs]),
            np.arange(len(pairs), dtype=np.int32), np.array([vocab[a + b] for a, b in pairs], np.int32))
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)

    @classmethod
    @functools.cache
    def load(cls, path: str) -> WordVocabulary:
        """Read once per Python worker."""
        return cls(path)

    def parts(self, text: str) -> list[tuple[str, int]]:
        """The text cut at special tokens: (normalised text, -1) or ("", id)."""
        out, rest = [], text
        while hit := min(((rest.find(s), s) for s in self.special if s in rest), default=None):
            out += [(normalise(rest[:hit[0]]), -1), ("", self.special[hit[1]])]
            rest = rest[hit[0] + len(hit[1]):]
        return [*out, (normalise(rest), -1)]

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, sizes) of the distinct words, the word numbers in text order, each text's bounds in them."""
        cut, special = [], []
        for n, text in enumerate(texts):
            if "<|" in text:
                for part, token in self.parts(text):
                    cut.append((part, n))
                    if token >= 0:
                        special.append((len(cut) - 1, token))
            else:
                cut.append((normalise(text), n))
        data, bounds = ragged.byte_view(pa_texts([x for x, _ in cut]))
        start, end = ragged.pieces(data, bounds, keep_spaces=False)
        codes, first = ragged.distinct(ragged.span_hashes(data, start, end))
        size = end[first] - start[first]
        raw = data[ragged.ragged_index(start[first], size)]
        symbols = self.inner[raw]
        tail = np.cumsum(size) - 1
        symbols[tail] = self.last[raw[tail]]
        ids, sizes = self.merges.apply(symbols, size)
        owner = np.searchsorted(bounds, start, side="right") - 1
        if special:
            at, token = (np.array(x) for x in zip(*special))
            place = np.searchsorted(owner, at)
            codes = np.insert(codes, place, len(sizes) + np.arange(len(token)))
            owner = np.insert(owner, place, at)
            ids, sizes = np.append(ids, token), np.append(sizes, np.ones(len(token), np.int64))
        text_of = np.array([n for _, n in cut], np.int64)[owner] if len(owner) else owner
        return ids, sizes, codes, np.searchsorted(text_of, np.arange(len(texts) + 1))

    def encode(self, texts: list[str]) -> Encoded:
        ids, sizes, codes, bounds = self.words(texts)
        total = np.concatenate([[0], np.cumsum(sizes[codes])])
        return Encoded(_spread(codes, ids, sizes), total[bounds])


class ByteVocabulary:
    """Byte-level BPE whose merges follow from the ranks of byte strings (a ``tiktoken`` file)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.piece = {rank: word for word, rank in ranks.items()}
        found = [(ranks[w[:i]], ranks[w[i:]], rank) for w, rank in ranks.items()
                 for i in range(1, len(w)) if w[:i] in ranks and w[i:] in ranks]
        left, right, rank = np.array(found, np.int32).T
        self.merges = Merges.build(left, right, rank, np.arange(max(self.piece) + 1, dtype=np.int32))
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    @classmethod
    @functools.cache
    def load(cls, path: str) -> ByteVocabulary:
        """Read once per Python worker."""
        return cls(path)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> Encoded:
        start, end = ragged.pieces(data, bounds, keep_spaces=True)
        codes, first = ragged.distinct(ragged.span_hashes(data, start, end))
        size = end[first] - start[first]
        ids, sizes = self.merges.apply(self.single[data[ragged.ragged_index(start[first], size)]], size)
        total = np.concatenate([[0], np.cumsum(sizes[codes])])
        return Encoded(_spread(codes, ids, sizes), total[np.searchsorted(start, bounds)])


def pa_texts(texts: list[str]):
    import pyarrow as pa

    return pa.array(texts, pa.large_string())


#: Does the same as ``normalise``, more slowly, with the library's newer Unicode tables.
LIBRARY_FORM = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


def normalise(text: str) -> str:
    """Composed and lower-cased character by character, so a capital sigma never becomes a final one."""
    if not text.isascii():
        # No letter with fewer than three bytes is newer than Python's tables, and most texts hold none with more.
        if np.frombuffer(text.encode(), np.uint8).max() >= 0xE0 and ragged.unknown_character().search(text):
            return LIBRARY_FORM.normalize_str(text)
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ")
    return text.lower()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]
