"""Token ids of the pieces of texts, each distinct piece encoded once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_PIECES = 500_000


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(counts.sum())]


def cut(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The parts of UTF-8 ``data`` between ``edges``."""
    edges = np.ascontiguousarray(edges, np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])


class PieceIds:
    """Looks up whole arrays of pieces; ``encode`` gives the ids of all new ones in a row, and how many each has.

    Known pieces and their ids are flat arrays, so that many take little
    memory.  When there are more than ``most``, all are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = CACHED_PIECES):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, pieces: pa.Array) -> None:
        ids, counts = self.encode(pieces.to_pylist())
        self.known = pa.concat_arrays([self.known, pieces])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts, self.ids = np.concatenate([self.counts, counts]), np.concatenate([self.ids, ids])

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        encoded = pieces.dictionary_encode()
        at = pc.index_in(encoded.dictionary, self.known)
        if at.null_count:
            if len(self.known) + at.null_count > self.most:
                self.forget()
                at = pa.nulls(len(at), pa.int32())
            new = pc.is_null(at).to_numpy(zero_copy_only=False)
            place = np.where(new, len(self.known) + np.cumsum(new) - 1, at.fill_null(0).to_numpy())
            self.learn(encoded.dictionary.filter(pa.array(new)))
        else:
            place = at.to_numpy()
        place = place[encoded.indices.to_numpy()]
        counts = self.counts[place]
        return gather(self.ids, self.starts[place], counts), counts
