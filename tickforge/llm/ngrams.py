"""Hashes of words and word n-grams for whole batches of texts, computed with NumPy.

A batch is one byte array.  With prefix sums of ``byte * P**position`` (modulo 2**64) the hash of
any byte range is one subtraction and one multiplication, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

PRIME = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(PRIME, -1, 1 << 64)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of letters and digits; every byte of a multi-byte character counts as part of a word.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0, 1, 2, ...`` modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def word_hashes(texts: list[bytes], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all maximal runs of ``word_bytes``, and the index at which each text's words
    begin (one more than texts)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = np.concatenate([[False], word_bytes[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(PRIME, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))


def word_ngrams(texts: list[str | None], n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words of each lower-cased text, in order, and the index at
    which each text's n-grams begin.  A text of fewer words has one n-gram of all its words; a
    text without words has none."""
    words, begins = word_hashes([(t or "").lower().encode("utf-8", "replace") for t in texts], LETTERS)
    counts = np.diff(begins)
    grams = np.maximum(counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(grams)])
    at = np.arange(offsets[-1]) + np.repeat(begins[:-1] - offsets[:-1], grams)
    last = np.repeat(begins[1:], grams)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k, power in enumerate(powers(PRIME, n)):
        total += np.where(at + k < last, padded[at + k], 0).astype(np.uint64) * power
    return mix(total), offsets


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted set of 44-bit n-gram hashes, and where each set begins."""
    texts = len(offsets) - 1
    keys = np.sort((np.repeat(np.arange(texts, dtype=np.uint64), np.diff(offsets)) << np.uint64(44))
                   | (hashes >> np.uint64(20)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    starts = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) << np.uint64(44))
    return keys & np.uint64((1 << 44) - 1), starts


def segment_min(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minimum of each non-empty segment; ``starts`` are the segments' first positions."""
    return np.minimum.reduceat(values, starts)
