"""Token counts of texts under a sentencepiece vocabulary.

Only the lengths leave the Python worker, never the ids.  Texts longer than
``PART_BYTES`` are cut at single spaces, where no piece of the vocabulary can
span the cut, and the parts are encoded in batches of about equal size.
"""

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PART_BYTES = 1 << 16
BATCH_BYTES = 1 << 20
# A lone space between two characters that are neither white space nor the sign that stands for it in pieces.
_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


@functools.lru_cache(maxsize=2)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return model, not any("▁" in p.lstrip("▁") for p in pieces)


def parts(text: str, size: int = PART_BYTES) -> list[str]:
    """``text`` cut at lone spaces into parts of about ``size`` characters.

    The space at a cut is dropped: the tokenizer puts one before every part.
    A text without such a space in reach stays whole up to the next one.
    """
    found, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        found.append(text[start : cut.start()])
        start = cut.end()
    return [*found, text[start:]]


def count_batch(texts: list[str], path: str) -> np.ndarray:
    """Token counts of ``texts``, encoded in batches of about ``BATCH_BYTES``."""
    model, can_cut = _processor(path)
    counts = np.zeros(len(texts), np.int64)
    batch, rows, size = [], [], 0

    def flush():
        np.add.at(counts, rows, [len(ids) for ids in model.encode(batch, num_threads=1)])

    for row, text in enumerate(texts):
        for part in parts(text) if can_cut else [text]:
            batch.append(part)
            rows.append(row)
            size += len(part)
            if size >= BATCH_BYTES:
                flush()
                batch, rows, size = [], [], 0
    if batch:
        flush()
    return counts


def token_count(text: Column, model: str) -> Column:
    """Tokens of a whole text, without begin and end tokens; a null text has none.

    ``model`` is the path of a sentencepiece file that every executor can read.
    """

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        from domlake.llm.token_counts import count_batch

        return pa.array(count_batch(pc.fill_null(texts, "").to_pylist(), model))

    return count(text)
