"""Vectorised helpers for text columns inside Arrow-batched tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)
# Bytes that are part of a word: all but ASCII white space.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
# Bytes of letters: ASCII letters, and all bytes of letters outside ASCII.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32
# Longer spans are digested one by one.
LONG_SPAN = 64
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Some rows of a text column: UTF-8 bytes and each row's bounds."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


class Words(NamedTuple):
    """Every word of some rows, in order."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 4096) -> Iterator[Texts]:
    """Cut a column into runs of rows of about ``max_bytes``; NULL is empty text.

    A text longer than that forms a run of its own, so memory follows the
    longest single text and not the size of the Arrow batch.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_rows, n)
        yield Texts(slice(first, last), flat[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` hashes any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(MULTIPLIER, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes anywhere."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def hash_bytes(word: bytes) -> int:
    """The hash that ``span_hashes`` gives the same bytes."""
    sums = prefix_sums(np.frombuffer(word, np.uint8))
    return int(span_hashes(sums, np.array([0]), np.array([len(word)]))[0])


def digest_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit digests of byte spans, mixed in after every eight bytes.

    Unlike the sums behind ``span_hashes``, no pattern of repeated letters makes
    different spans equal.
    """
    # The eight bytes that begin at every place, as one number.
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    size = end - start
    digests = mix(size.astype(np.uint64) + np.uint64(MULTIPLIER))
    for i in np.flatnonzero(size > LONG_SPAN):
        digests[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest())
    open_spans = np.flatnonzero((size > 0) & (size <= LONG_SPAN))
    for done in range(0, LONG_SPAN, 8):
        if not len(open_spans):
            break
        rest = size[open_spans] - done
        block = blocks[start[open_spans] + done] & _FIRST_BYTES[np.minimum(rest, 8)]
        digests[open_spans] = mix((digests[open_spans] ^ block) * np.uint64(MULTIPLIER))
        open_spans = open_spans[rest > 8]
    return digests


def word_spans(texts: Texts, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end of all words, by default those between ASCII white space."""
    data = texts.data
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inner = word_bytes[data]
    opens = np.ones(len(data), bool)
    opens[1:] = ~inner[:-1]
    heads = texts.bounds[:-1]
    opens[heads[heads < len(data)]] = True
    closes = np.ones(len(data), bool)
    closes[:-1] = ~inner[1:] | opens[1:]
    start = np.flatnonzero(inner & opens)
    end = np.flatnonzero(inner & closes) + 1
    return np.searchsorted(texts.bounds, start, side="right") - 1, start, end


def split_words(texts: Texts) -> Words:
    """Hash all words between ASCII white space (bytes 9 to 13 and 32)."""
    doc, start, end = word_spans(texts)
    return Words(digest_spans(texts.data, start, end), doc, start, end)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words of one row.

    Returns the hashes and the index of each run's first word.
    """
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(MULTIPLIER) + words.hashes[i : n + i]
    whole = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    return mix(hashes[whole]), whole
