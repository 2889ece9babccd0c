"""Whole Arrow batches of texts as numpy arrays of bytes and words."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
BREAKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive texts, about ``size`` at a time, and the bounds of each text in them.

    Nulls count as empty.  A text longer than ``size`` is a slice of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to
        # Arrow keeps the memory it freed, which numpy cannot use.
        pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_STEP = 0x2545F4914F6CDD1D
_BACK = pow(_STEP, -1, 1 << 64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def runs(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = BREAKS) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word: bytes of one text between those that ``breaks`` marks."""
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], solid[:-1]]) & ~edge[:-1]
    after = np.concatenate([solid[1:], [False]]) & ~edge[1:]
    return np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1


def words(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = BREAKS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a slice, ASCII letters lower-cased: 64-bit hash, first byte, end, and text of each.

    Words are runs of characters other than space, tab and line ends, or than
    the bytes that ``breaks`` marks.  The hash is a polynomial of the bytes, read
    off running sums, so no word is touched by itself.
    """
    starts, ends = runs(data, bounds, breaks)
    room = 1 << max(21, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[LOWER[data]] * _powers(_STEP, room)[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BACK, room)[starts])
    return hashes, starts, ends, np.searchsorted(bounds, starts, "right") - 1


def shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text: their texts and 63-bit hashes, sorted by both.

    A text with fewer words gives its whole word sequence as one shingle, a
    text without words gives none.
    """
    hashes, _, _, text = words(data, bounds)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    join = lambda first, n: mix(sum(hashes[first + k] * factors[k] for k in range(n)) + np.uint64(n)) >> np.uint64(1)
    first = np.arange(max(0, len(text) - width + 1))
    first = first[text[first] == text[first + width - 1]]
    found, of = [join(first, width)], [text[first]]
    counts = np.bincount(text, minlength=len(bounds) - 1)
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        found.append(join(np.searchsorted(text, short), n))
        of.append(short)
    found, of = np.concatenate(found).view(np.int64), np.concatenate(of)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return of[new], found[new]
