"""Words of many texts at once, as arrays of hashes.

A word is a run of anything but ASCII white space. The hashes depend on nothing but the
word's bytes, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into arrays together. One text is never split.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Hashes of the words of some texts, one text after another."""

    hashes: np.ndarray
    #: Where each text's words begin in ``hashes``, and the end of the last.
    bounds: np.ndarray
    #: Which rows of the batch the texts are.
    rows: slice

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _hash_words(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``data`` holds the texts' bytes, each text followed by a space."""
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(text_ends) + 1, np.int64)
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    lengths = ends - starts
    letters = data[~space].astype(np.uint64) + np.uint64(1)
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(offsets, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _FACTOR, np.uint64))
    sums = np.add.reduceat(letters * powers[place], offsets)
    return mixed(sums), np.concatenate(([0], np.searchsorted(starts, text_ends)))


def chunks_of_words(texts: pa.Array) -> Iterator[Words]:
    """The words of all ``texts`` (strings or their UTF-8; null: none), about a megabyte at a time."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    chunk = np.cumsum(sizes + 1) // CHUNK_BYTES
    bounds = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(chunk)) + 1, [len(sizes)])))
    for first, last in zip(bounds[:-1], bounds[1:]):
        encoded = texts.slice(first, last - first).cast(pa.binary()).to_pylist()
        data = np.frombuffer(b" ".join(t or b"" for t in encoded) + b" ", np.uint8)
        yield Words(*_hash_words(data, np.cumsum(sizes[first:last] + 1)), slice(int(first), int(last)))


def run_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of the ``words`` words from each word on; the array's last entries are cut short."""

    runs, length = hashes, 1
    while length < words:
        # A longer run is this one and the one of the same length that ends where it shall end.
        step = min(length, words - length)
        later = np.zeros_like(runs)
        later[: max(len(runs) - step, 0)] = runs[step:]
        runs, length = mixed(runs + np.uint64(step)) * _FACTOR + later, length + step
    return mixed(runs)
