"""Hashes of the words and word shingles of many texts at once, for use inside tasks.

A word is a maximal run of bytes other than space and the control characters
tab, LF, VT, FF and CR; A-Z count as a-z. Words are identified by 64-bit
hashes, so two different words of a corpus share one with negligible chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"

# Bytes of text hashed in one go: bounds the work arrays to some tens of MB
# (a single longer text is still taken whole).
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_classes(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


_WORD_BYTE = byte_classes(SPACES)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _ODD, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and the n + 1 offsets of its texts.
    A null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    dtype = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = _WORD_BYTE,
               prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, bounds, starts)``: the word hashes of all texts in order, the n + 1 offsets
    of each text's words among them, and the byte position where each word starts.

    With ``prefixes``, ``hashes`` has a column for the word and one for each of its first
    so many bytes, 0 where the word is shorter."""
    global _POWERS
    inside = word_byte[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first_bytes = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[first_bytes] = inside[first_bytes]
    starts = np.flatnonzero(start)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), bounds, starts
    letters = data[inside]
    first = np.flatnonzero(start[inside])
    lengths = np.diff(first, append=len(letters))
    if lengths.max() > len(_POWERS):
        _POWERS = _powers(int(lengths.max()))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _BYTE_VALUE[letters] * _POWERS[place]
    whole = mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    if not prefixes:
        return whole, bounds, starts
    starts_of = [np.where(lengths >= k, mix(np.add.reduceat(np.where(place < k, values, 0), first) - np.uint64(k)), 0)
                 for k in prefixes]
    return np.column_stack([whole, *starts_of]), bounds, starts


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes:
    ``(first, last + 1, bytes, offsets)`` of each run."""
    data, offsets = text_buffers(texts)
    at, n = 0, len(offsets) - 1
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), n)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words. A text with
    fewer words has one shingle, its whole sequence; one without words has none."""
    for first, last, data, offsets in chunks(texts):
        words, bounds, _ = hash_words(data, offsets)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs = (runs ^ words[k:k + len(runs)]) * _ODD
            runs ^= runs >> np.uint64(29)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                s = np.sort(runs[a:b - size + 1])
                yield s[np.append(True, s[1:] != s[:-1])]
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for k in range(a, b):
                    whole = mix(whole * _ODD ^ words[k:k + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
