"""Words and word windows of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z in lower case.
Texts are taken in slices of bounded size, so memory does not follow the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_VALUE = np.where(_SPACE, 0, np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES) + 1).astype(np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def constants(n: int, seed: int) -> np.ndarray:
    """The first n of an endless fixed sequence of odd 64-bit numbers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


class Words(NamedTuple):
    """Words of the texts `first` to `first + texts - 1` of a batch, in order."""

    first: int
    texts: int
    hashes: np.ndarray
    counts: np.ndarray  #: words in each text


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets) for consecutive texts; a text longer than a slice has its own."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield begin, data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end


def words(texts: pa.Array) -> Iterator[Words]:
    for first, data, offsets in text_slices(texts):
        n = len(offsets) - 1
        if not len(data):
            yield Words(first, n, np.empty(0, np.uint64), np.zeros(n, np.int64))
            continue
        inside = ~_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        if not len(starts):
            yield Words(first, n, np.empty(0, np.uint64), np.zeros(n, np.int64))
            continue
        data = data[starts[0] :]
        at = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(starts, append=starts[0] + len(data)))
        weights = constants(int(at.max()) + 1, 1)[at]
        hashes = mixed(np.add.reduceat(_VALUE[data] * weights, starts - starts[0]))
        yield Words(first, n, hashes, np.diff(np.searchsorted(starts, offsets)))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words in a text, and how many each text has.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    factors = constants(size + 1, 2)
    ends = np.cumsum(found.counts)
    text = np.repeat(np.arange(found.texts), found.counts)
    n = len(found.hashes) - size + 1
    if n > 0:
        runs = sum(found.hashes[k : n + k] * factors[k] for k in range(size))
        whole = text[:n] == text[size - 1 :]
        runs, owner = runs[whole], text[:n][whole]
    else:
        runs, owner = np.empty(0, np.uint64), np.empty(0, np.int64)
    few = np.flatnonzero((found.counts > 0) & (found.counts < size))
    short = np.array([(found.hashes[ends[i] - found.counts[i] : ends[i]] * factors[: found.counts[i]]).sum() for i in few], dtype=np.uint64)
    short += factors[size] * found.counts[few].astype(np.uint64)
    order = np.argsort(np.concatenate([owner, few]), kind="stable")
    return mixed(np.concatenate([runs, short])[order]), np.bincount(np.concatenate([owner, few]).astype(np.int64), minlength=found.texts)
