"""Texts of an Arrow batch as one byte buffer with offsets, cut and hashed by numpy.

A batch is worked off in chunks of a few megabytes, so the arrays made from
it stay small however many rows a batch holds; a single longer text is a
chunk of its own.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, pre_tokenizers

CHUNK_BYTES = 4 << 20

SPACE, LETTER, NUMBER, OTHER = range(4)

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary array; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``limit`` text bytes."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.cache
def byte_codes() -> np.ndarray:
    """A random-looking 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


@functools.cache
def powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, MULTIPLIER)], dtype=np.uint64)


def gram_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k bytes from each position on; k is a power of two.

    Doubles the hashed length each step, so it takes log2(k) passes.
    """
    h, size = byte_codes()[data], 1
    while size < k:
        h = h[:-size] + h[size:] * powers(k + 1)[size] if len(h) > size else h[:0]
        size *= 2
    return mix(h)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each non-empty span of bytes; spans are in order and do not overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    at = ragged_index(start, size)
    step = at - np.repeat(start, size)
    longest = int(size.max())
    value = byte_codes()[data[at]] * powers(1 << max(6, longest.bit_length()))[step]
    return mix(np.add.reduceat(value, np.cumsum(size) - size))


def ragged_index(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (size[0] values), then the same for the next one."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum()), dtype=np.int64) + np.repeat(start - before, size)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds; an empty run sums to 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of each value, place where each number comes first)."""
    codes, found = pd.factorize(hashes)
    first = np.zeros(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


@functools.cache
def unknown_characters() -> str:
    """The characters that Python's Unicode tables lack; the tokenizer library may know some of them.

    Unicode has no letters or numbers from U+40000 on.
    """
    return "".join(c for c in map(chr, range(0x40000)) if unicodedata.category(c) == "Cn")


@functools.cache
def unknown_character() -> re.Pattern[str]:
    """Matches one of the ``unknown_characters``."""
    code = np.array([ord(c) for c in unknown_characters()])
    first = np.flatnonzero(np.diff(code, prepend=-2) != 1)
    last = np.append(first[1:], len(code)) - 1
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(code[first], code[last])) + "]")


@functools.cache
def _classes() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point, as the tokenizer library has them."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        np.uint8, 0x110000)
    newer = unknown_characters()
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run, _ in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(newer):
            table[[ord(c) for c in run]] = kind
    table[WHITE_SPACE] = SPACE
    return table


def character_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each UTF-8 byte belongs to."""
    table = _classes()
    found = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead]
        more = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        code = first & (0x3F >> more).astype(np.uint8)
        code = code.astype(np.int64)
        for k in (1, 2, 3):
            has = more >= k
            code[has] = code[has] << 6 | data[lead[has] + k] & 0x3F
        kind = table[code]
        for k in (0, 1, 2, 3):
            has = more >= k
            found[lead[has] + k] = kind[has]
    return found


def white_space_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the runs free of blanks, tabs and line ends within each text."""
    gap = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    inside = np.concatenate([[False], ~gap, [False]])
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return start, end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)


def pieces(data: np.ndarray, bounds: np.ndarray, *, keep_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the pieces that a byte-pair tokenizer merges separately.

    Both forms cut runs of letters, numbers and other signs, and the English
    endings after a lone apostrophe ('s 't 're 've 'm 'll 'd). With
    ``keep_spaces`` a blank joins the piece after it and other white space
    stays; without, white space goes and every digit is a piece of its own.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = character_classes(data)
    head = (data & 0xC0) != 0x80
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    if not keep_spaces:
        new |= (kind == NUMBER) & head
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    new |= begins[:-1]
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(data))
    what = kind[start]
    # A piece is followed by another one of the same text, or by the text's end.
    follows = ~begins[end]
    if keep_spaces:
        gap = np.flatnonzero((what == SPACE) & follows)
        blank = data[end[gap] - 1] == 0x20
        joined = gap[blank]
        end[joined] -= 1
        start[joined + 1] -= 1
        alone = gap[~blank]
        tail = end[alone] - 1
        for _ in range(3):
            tail -= ~head[tail]
        end_of_tail = end[alone].copy()
        end[alone] = tail
    apostrophe = np.flatnonzero((data[start] == 0x27) & (end - start == 1) & follows)
    apostrophe = apostrophe[what[np.minimum(apostrophe + 1, len(what) - 1)] == LETTER]
    if len(apostrophe):
        a = data[end[apostrophe]]
        run = end[apostrophe + 1] - start[apostrophe + 1]
        b = np.where(run > 1, data[np.minimum(end[apostrophe] + 1, len(data) - 1)], 0)
        size = np.isin(a, list(b"stmd")) + 2 * (((a == ord("r")) | (a == ord("v"))) & (b == ord("e"))
                                                | (a == ord("l")) & (b == ord("l")))
        end[apostrophe] += size
        start[apostrophe + 1] += size
    if keep_spaces:
        if len(alone):
            order = np.argsort(np.append(start, tail), kind="stable")
            start, end = np.append(start, tail)[order], np.append(end, end_of_tail)[order]
        keep = end > start
    else:
        keep = (end > start) & (what != SPACE)
    return start[keep], end[keep]
