"""Weighted acyclic automata that map sequences of words to how often they occur."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


class Level(NamedTuple):
    """Arcs at one depth: the arc that each follows, its word, and how many sequences pass it."""

    parent: np.ndarray
    word: np.ndarray
    count: np.ndarray


def ranked(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct ``words`` in byte order, and the place of each word among them."""
    encoded = words.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary.cast(pa.large_binary())).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return encoded.dictionary.take(pa.array(order)), place[encoded.indices.to_numpy()]


@dataclass
class CountTransducer:
    """A tree-shaped automaton: an arc for each distinct beginning of the sequences.

    The weight of an arc is the number of sequences that begin with the words up
    to it.  Arcs name their words by their places in ``words``.
    """

    words: pa.Array
    levels: list[Level]

    @classmethod
    def build(cls, words: pa.Array, sequences: np.ndarray) -> "CountTransducer":
        """From sorted ``sequences``: rows of 1 + places in ``words``, filled up with 0."""
        used = np.zeros(len(words) + 1, bool)
        used[sequences] = True
        used[0] = False
        codes = np.where(used, np.cumsum(used) - 1, -1)[sequences]
        levels, new = [], np.zeros(len(codes), bool)
        new[:1] = True
        arc = np.zeros(len(codes), np.int64)
        for column in codes.T:
            new[1:] |= column[1:] != column[:-1]
            first = np.flatnonzero(new & (column >= 0))
            # Sequences that end here keep the arc before, which nothing follows.
            number = np.cumsum(new & (column >= 0)) - 1
            sizes = np.bincount(number[column >= 0], minlength=len(first))
            levels.append(Level(arc[first], column[first], sizes))
            arc = number
        return cls(words.filter(pa.array(used[1:])), levels)

    @classmethod
    def union(cls, parts: list["CountTransducer"], least: int = 1, ends: tuple[tuple[str, ...], ...] = ()) -> "CountTransducer":
        """One automaton with the sums of all weights, without arcs that weigh less than ``least``.

        Arcs of the first level, and those on the paths of ``ends``, always stay.
        """
        words, codes = ranked(pa.concat_arrays([p.words for p in parts]))
        codes = np.split(codes, np.cumsum([len(p.words) for p in parts])[:-1])
        size = len(words) + 1
        ends = [pc.index_in(pa.array(end, pa.string()), words).fill_null(-1).to_numpy() for end in ends]
        on_path, levels = [0] * len(ends), []
        kept, starts = np.zeros(1, np.int64), np.zeros(len(parts), np.int64)
        for depth, arcs in enumerate(zip(*(p.levels for p in parts))):
            word = np.concatenate([c[a.word] for c, a in zip(codes, arcs)])
            parent = kept[np.concatenate([a.parent + s for s, a in zip(starts, arcs)])]
            known = np.flatnonzero(parent >= 0)
            keys, place = np.unique(parent[known] * size + word[known], return_inverse=True)
            count = np.bincount(place, np.concatenate([a.count for a in arcs])[known], len(keys)).astype(np.int64)
            stay = count >= least if depth else np.ones(len(keys), bool)
            at = [int(np.searchsorted(keys, p * size + e[depth])) if p >= 0 and depth < len(e) and e[depth] >= 0 else -1 for p, e in zip(on_path, ends)]
            at = [a if 0 <= a < len(keys) and keys[a] == p * size + e[depth] else -1 for a, p, e in zip(at, on_path, ends)]
            stay[[a for a in at if a >= 0]] = True
            number = np.where(stay, np.cumsum(stay) - 1, -1)
            on_path = [int(number[a]) if a >= 0 else -1 for a in at]
            levels.append(Level(keys[stay] // size, keys[stay] % size, count[stay]))
            kept = np.full(len(word), -1)
            kept[known] = number[place]
            starts = np.cumsum([0, *(len(a.word) for a in arcs)])[:-1]
        return cls(words, levels)

    def sequences(self) -> list[pa.Array]:
        """Per level the words of each arc's sequence from the second one on, joined by spaces."""
        found = [pa.nulls(len(self.levels[0].word), pa.string())]
        for level in self.levels[1:]:
            before, word = found[-1].take(pa.array(level.parent)), self.words.take(pa.array(level.word))
            found.append(pc.binary_join_element_wise(before, word, " ", null_handling="skip"))
        return found


def _squeeze(*columns: np.ndarray) -> bytes:
    """Small whole numbers, compressed with their bytes apart: the high ones are nearly all 0."""
    numbers = np.concatenate(columns).astype("<i4")
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes())


def _restore(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def pack(automaton: CountTransducer, names: pa.Array, known: np.ndarray) -> dict[str, bytes]:
    """An automaton whose words are places in ``names``, as compressed bytes.

    ``known`` has the place of each name in a table of common words, ascending,
    or -1.  Only words that the table lacks are written out; none may hold a line end.
    """
    places = automaton.words.to_numpy()
    codes = known[places]
    common = codes >= 0
    other = names.take(pa.array(places[~common])).to_pylist()
    moved = np.where(common, np.cumsum(common), common.sum() + np.cumsum(~common)) - 1
    levels = automaton.levels
    return {
        "common": _squeeze(np.diff(codes[common], prepend=0)),
        "other": zstandard.compress("".join(f"{w}\n" for w in other).encode()),
        "sizes": _squeeze([len(x.word) for x in levels]),
        "arcs": _squeeze(*(np.diff(x.parent, prepend=0) for x in levels), *(moved[x.word] for x in levels), *(x.count for x in levels)),
    }


def unpack(row: dict[str, bytes], table: pa.Array) -> CountTransducer:
    """The automaton that ``pack`` made with the same ``table`` of common words; its words are not sorted."""
    other = zstandard.decompress(row["other"]).decode().split("\n")[:-1]
    words = pa.concat_arrays([table.take(pa.array(np.cumsum(_restore(row["common"])))), pa.array(other, table.type)])
    ends = np.cumsum(_restore(row["sizes"]))
    parents, arcs, counts = (np.split(x, ends[:-1]) for x in np.split(_restore(row["arcs"]), 3))
    return CountTransducer(words, [Level(np.cumsum(p, dtype=np.int32), w, n) for p, w, n in zip(parents, arcs, counts)])
