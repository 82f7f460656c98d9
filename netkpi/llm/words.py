"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A block is a run of rows whose texts together stay within a byte limit, so that the arrays
made from it stay small; one text over the limit forms a block of its own. Words are known by
a 64-bit hash of their bytes that is the same in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

#: Bytes of text that are worked on together.
BLOCK_BYTES = 4 << 20
#: Longer words are hashed one by one.
LONG_WORD = 1 << 20
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_classes(separators: Iterable[int], lower: bool = False) -> np.ndarray:
    """What each byte counts as: 0 for separators, else itself, with A-Z lower-cased if asked for."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but blanks, tabs and line ends.
PLAIN = byte_classes([0, *WHITE_SPACE])
#: Any byte but white space, where a zero byte belongs to a word too.
PLAIN[0] = 0xFF
#: Lower-cased runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_classes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)
#: Lines, without the line feeds between them.
LINES = byte_classes([0x0A])
LINES[0] = 0xFF


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0, 1, 2 ... and their inverses, modulo 2**64."""
    both = []
    for factor in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(12, int(size).bit_length()))


@dataclass
class Words:
    """Words of a block: hashes, byte positions, and the number of the first word of each row (and the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column's texts, one after the other, and where each text starts (and the end). Null: empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray = PLAIN) -> Words:
    """Split texts into words; no word spans two texts."""
    kinds = classes[data]
    inside = kinds != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    at, to = bounds[:-1][filled], bounds[1:][filled] - 1
    first[at] = inside[at]
    last[to] = inside[to]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(_hashes(kinds, starts, ends), starts, ends, np.searchsorted(starts, bounds))


def _hashes(kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from running sums over about LONG_WORD bytes at a time."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + LONG_WORD, "right"))
        if j <= i:
            word = hashlib.blake2b(kinds[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(word, np.uint64)[0]
            i += 1
            continue
        low = starts[i]
        up, down = powers(ends[j - 1] - low)
        values = BYTE_VALUES[kinds[low : ends[j - 1]]]
        values *= up[: len(values)]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mixed((sums[e] - sums[s]) * down[s])
        i = j
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` consecutive values, by the run's first position; runs past the end are left out."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[width:] - sums[:n]) * down[:n])


def window_starts(words: Words, width: int) -> np.ndarray:
    """Whether a run of `width` words from each word on stays within its row."""
    left = np.repeat(words.rows[1:], words.counts) - np.arange(len(words.hashes))
    return left >= width


def squeezed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second ones and so on, of which the high ones are mostly alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def restored(blob: bytes, kind: type) -> np.ndarray:
    """The numbers that `squeezed` made these bytes from."""
    size, width = int.from_bytes(blob[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(blob[8:], size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def all_restored(blobs: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a column of `squeezed` blobs in one array, and where each row's begin (and the end)."""
    rows = [restored(blob, kind) for blob in blobs.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *rows]), np.cumsum([0, *map(len, rows)])


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and each value's place among them; quick where values repeat, as only distinct ones are sorted."""
    found, distinct = pd.factorize(values)
    order = np.argsort(distinct)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[found]


def ranked_by_number(values: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Each value's place among the distinct ones, where small numbers already tell which values are equal."""
    at = np.full(int(numbers.max(initial=-1)) + 1, -1)
    at[numbers] = np.arange(len(numbers))
    used = np.flatnonzero(at >= 0)
    at[used[np.argsort(values[at[used]])]] = np.arange(len(used))
    return at[numbers]


def sorted_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """The order of pairs by `major`, then by `minor`, an unsigned number of up to 32 bits. Equal pairs come in any order."""
    return sorted_places(ranked(major)[1], minor)


def sorted_places(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Like `sorted_pairs`, where `major` holds places such as `ranked` returns.

    Where both are small, pairs and their positions fit into single numbers, which sort much faster than positions alone.
    """
    of_minor, of_position = int(minor.max(initial=0)).bit_length(), len(minor).bit_length()
    pairs = major.astype(np.uint64) << np.uint64(of_minor) | minor.astype(np.uint64)
    if int(pairs.max(initial=0)).bit_length() + of_position > 64:
        return np.argsort(pairs)
    pairs = np.sort(pairs << np.uint64(of_position) | np.arange(len(pairs), dtype=np.uint64))
    return (pairs & np.uint64((1 << of_position) - 1)).astype(np.int64)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of `size` positions lie in at least one of the spans."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1].astype(np.int64)
    steps -= np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(steps[:-1]) > 0


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between the bounds of each row."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def blocks(batches: Iterable[pa.RecordBatch], column: str | int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold at most `limit` bytes, or a single row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
