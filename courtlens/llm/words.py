"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Works on the UTF-8 bytes of an Arrow string column, so no Python object is made
per word.  A-Z count as a-z unless asked otherwise.  Two kinds of separators are known: white space
alone, and everything in ASCII that is neither digit nor letter.  Different
words (or word sequences) get equal hashes with odds of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_EXACT_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _EXACT_VALUES[_FOLD]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)

# Bytes inside words, for the two kinds of separators.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """Words of a block: text ``i`` has those from ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The column in order, in slices of about ``size`` bytes; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts[at:stop]
        at = stop


def utf8(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a block on end, and where each begins (one entry more than texts)."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of each span of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _EXACT_VALUES)[data] * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * _power(_INVERSE, len(data) + 1)[start])


def find_words(texts: pa.LargeStringArray, inside: np.ndarray, fold: bool = True) -> Words:
    """Words of each text: longest runs of bytes that ``inside`` allows."""
    data, bounds = utf8(texts)
    size = len(data)
    within = np.zeros(size + 2, bool)
    within[1:-1] = inside[data]
    begins = within[1:-1] & ~within[:-2]
    ends = within[1:-1] & ~within[2:]
    cuts = bounds[(bounds > 0) & (bounds < size)]
    begins[cuts] = within[cuts + 1]
    ends[cuts - 1] = within[cuts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(span_hashes(data, start, end, fold), np.searchsorted(start, bounds), start, end)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` consecutive words of one text."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * _NEXT_WORD + words.hashes[k : k + count]
    last = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(count) + length <= last[:count])
    return starts, mixed(total[starts])


def sequence_hash(hashes: np.ndarray) -> np.uint64:
    """Hash of a whole word sequence; for ``length`` words the one ``windows`` gives."""
    total = np.zeros(1, np.uint64)
    for value in hashes:
        total = total * _NEXT_WORD + value
    return mixed(total)[0]
