"""Byte-level BPE: texts to token ids and back.

Texts are first cut into words, numbers, signs and white space.  The cuts are
found for a whole batch at once: every code point gets a symbol, every symbol
is a function on the states of a small automaton, and since composing such
functions is associative, a doubling scan gives the state at each position.
Each distinct slice between cuts is then merged by rank once and remembered.
"""

import base64
import functools
import heapq
import itertools
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from domlake.llm.arrays import slices
from domlake.llm.pieces import PieceIds, cut, gather

SHORT_SLICE = 200

WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that are cut off after an apostrophe.
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")

# What a code point is.
LETTER, NUMBER, SIGN, SPACE = range(4)
# Symbols: the four above; white space right before something else, plain or not; an
# apostrophe before one or two letters of an ending; and the first of a text.
PLAIN, BREAK, SHORT, LONG = range(4, 8)
FIRST = 8
# States: inside each kind of slice; after a plain space that opens the next slice; one or
# two letters before the end of an ending; after it; after a single break.
OPEN, LAST, LAST_BUT_ONE, ENDED = range(4, 8)
STATES = 8


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a slice begins at it."""
    if symbol >= FIRST:
        return _step(ENDED, symbol - FIRST)[0], True
    if symbol == LETTER and state in (LAST, LAST_BUT_ONE):
        return (ENDED if state == LAST else LAST), False
    if symbol in (SHORT, LONG):
        if state in (SIGN, OPEN):
            return SIGN, False
        return (LAST if symbol == SHORT else LAST_BUT_ONE), True
    if symbol in (PLAIN, BREAK):
        return (OPEN if symbol == PLAIN else ENDED), True
    return symbol, not (state == symbol or state == OPEN and symbol != SPACE)


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Kinds of code points, functions of symbols, compositions of functions, and cuts.

    Functions are numbered as they are found by composing those of the symbols.
    """
    kinds = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            kinds[code] = LETTER if kind == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    symbols = [tuple(_step(s, x)[0] for s in range(STATES)) for x in range(2 * FIRST)]
    functions = list(dict.fromkeys(symbols))
    for f in functions:
        for g in symbols:
            if (h := tuple(g[s] for s in f)) not in functions:
                functions.append(h)
    number = {f: i for i, f in enumerate(functions)}
    then = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    cuts = np.array([[_step(s, x)[1] for x in range(2 * FIRST)] for s in range(STATES)])
    ends = np.array([f[ENDED] for f in functions], np.uint8)
    return kinds, np.array([number[f] for f in symbols], np.uint8), then, cuts, ends


def _symbols(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The symbol of each code point; ``firsts`` are the places where texts begin."""
    kinds = _tables()[0][codes]
    starts = np.zeros(len(codes) + 2, bool)
    starts[firsts] = True
    starts[len(codes) :] = True
    codes, following = np.append(codes, [0, 0]), np.append(kinds, [SPACE, SPACE])
    symbols = kinds.copy()
    last = np.flatnonzero((kinds == SPACE) & (following[1:-1] != SPACE) & ~starts[1:-1])
    symbols[last] = np.where(codes[last] == ord(" "), PLAIN, BREAK)
    for at in np.flatnonzero((codes[:-2] == ord("'")) & ~starts[1:-1]):
        if chr(codes[at + 1]) in ONE_LETTER:
            symbols[at] = SHORT
        elif not starts[at + 2] and chr(codes[at + 1]) + chr(codes[at + 2]) in TWO_LETTERS:
            symbols[at] = LONG
    symbols[firsts] += FIRST
    return symbols


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bytes at which slices begin in the UTF-8 ``data`` of texts with these ``bounds``."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    place = np.flatnonzero(data & 0xC0 != 0x80)
    firsts = np.searchsorted(place, np.unique(bounds[:-1][np.diff(bounds) > 0]))
    symbols = _symbols(codes, firsts)
    _, of_symbol, then, opens, ends = _tables()
    # After the pass of width w, a place holds the function of the 2w symbols up to it.
    # The first symbol of a text ignores the state, so nothing crosses texts.
    found, width = of_symbol[symbols], 1
    while width < len(found):
        wider = found.copy()
        wider[width:] = then[found[:-width], found[width:]]
        if (wider == found).all():
            break
        found, width = wider, 2 * width
    before = np.append(np.uint8(ENDED), ends[found])[:-1]
    return place[opens[before, symbols]]


class BytePairs:
    """Token ids of texts by the ranks of a vocabulary, and bytes of ids."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.whole = ranks
        self.size = max(ranks.values()) + 1
        halves = ((token[:k], token[k:], rank) for token, rank in ranks.items() for k in range(1, len(token)))
        self.pairs = {ranks[a] * self.size + ranks[b]: rank for a, b, rank in halves if a in ranks and b in ranks}
        self.slices = PieceIds(self.merge_all)
        # The bytes of all tokens in a row, and the offset of each.
        tokens = {i: token for token, i in ranks.items()}
        tokens = [tokens.get(i, b"") for i in range(self.size)]
        self.text, self.lengths = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def merge_all(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all slices in a row, and how many each has."""
        found = list(map(self.merged, pieces))
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, counts.sum()), counts

    def merged(self, piece: str) -> list[int]:
        """The ids of one slice."""
        data = piece.encode()
        if data in self.whole:
            return [self.whole[data]]
        return (self.merge if len(data) <= SHORT_SLICE else self.merge_long)([self.bytes[b] for b in data])

    def merge(self, ids: list[int]) -> list[int]:
        """Merge neighbours, lowest rank first and the left one of equals, until none has a rank."""
        size, none = self.size, self.size
        rank = self.pairs.get
        ranks = [rank(a * size + b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i : i + 2] = [best]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] * size + best, none)
            if i < len(ranks):
                ranks[i] = rank(best * size + ids[i + 1], none)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """As ``merge``, with a heap of the pairs, so that time stays near the length."""
        n = len(ids)
        after, before, heap = list(range(1, n + 1)), list(range(-1, n - 1)), []

        def offer(a):
            if a >= 0 and after[a] < n and (rank := self.pairs.get(ids[a] * self.size + ids[after[a]])) is not None:
                heapq.heappush(heap, (rank, a, ids[a], after[a], ids[after[a]]))

        for a in range(n):
            offer(a)
        while heap:
            rank, a, left, b, right = heapq.heappop(heap)
            if after[a] != b or ids[a] != left or ids[b] != right:
                continue
            ids[a], ids[b], after[a] = rank, -1, after[b]
            if after[a] < n:
                before[after[a]] = a
            offer(a)
            offer(before[a])
        return [i for i in ids if i >= 0]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of texts, and where those of each text begin and end."""
        begins = cuts(data, bounds)
        ids, counts = self.slices(cut(data, np.append(begins, len(data))))
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(begins, bounds)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a text from its ids, read at the offsets of its tokens."""
        return gather(self.text, self.offsets[ids], self.lengths[ids]).tobytes()


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairs:
    return BytePairs(path)


def encode_batch(texts: pa.Array, ranks: str) -> pa.Array:
    pairs, found = vocabulary(ranks), [pa.array([], pa.binary())]
    for data, bounds in slices(texts):
        ids, ends = pairs.encode(data, bounds)
        found.append(pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]))
    return pa.concat_arrays(found)


def decode_batch(ids: pa.Array, ranks: str) -> pa.Array:
    pairs = vocabulary(ranks)
    return pa.array([x.is_valid and pairs.decode(np.frombuffer(x.as_py(), "<u4")) or b"" for x in ids], pa.binary())


def bpe_encode(text: Column, ranks: str) -> Column:
    """Token ids of a whole text as 32-bit little-endian numbers; a null text has none.

    ``ranks`` is the path of a file with one token in base64 and its rank per
    line, which every executor can read.  No special tokens are made.
    """

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        from domlake.llm.byte_pair import encode_batch

        return encode_batch(texts, ranks)

    return encode(text)


def bpe_decode(ids: Column, ranks: str) -> Column:
    """The bytes of the text that ``bpe_encode`` gave these ids for; null ids give none."""

    @arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        from domlake.llm.byte_pair import decode_batch

        return decode_batch(values, ranks)

    return decode(ids)
