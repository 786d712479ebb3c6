"""Fingerprints of texts that stay alike when the texts are edited.

A rolling hash over ``WINDOW`` bytes decides where a text is cut, so cuts depend on the text around
them only and an edit changes the chunks it touches, not those after it. The hash's trailing zero
bits give every possible cut a level: those of level *k* or more lie 2**k bytes apart on average. A
text uses the lowest level at which it has at most ``MAX_CHUNKS`` chunks (leaving out levels that its
length rules out but by chance). Its fingerprint is ``level:chunks:coarser chunks``, with one
ideograph for the hash of each chunk, at that level and at the next one. A text of up to
``MAX_CHUNKS`` bytes is cut at every byte.

Fingerprints are compared by the edit distance between the chunks of equal level. Texts whose
levels are two or more apart count as unlike: their lengths differ by a multiple, or one is largely
repetition and the other isn't.

Equal texts have equal fingerprints; null, empty texts and only they have no chunk.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicscore.llm.words import Block, Spans, add_columns, hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 7
MAX_CHUNKS = 64
#: The first of the 2**14 ideographs that stand for chunks.
FIRST_SIGN = 0x4E00


def _signs(block: Block, cuts: np.ndarray) -> list[str]:
    """One string for each row: a sign for each chunk between ``cuts``, the places where chunks begin."""
    filled = block.offsets[:-1] < block.offsets[1:]
    start = np.union1d(block.offsets[:-1][filled], cuts)
    bounds = np.searchsorted(start, block.offsets)
    chunks = Spans(start, np.append(start[1:], block.offsets[-1])[: len(start)], bounds)
    signs = (FIRST_SIGN + (hashes(block, chunks) >> np.uint64(50)).astype("<u4")).astype("<u4").tobytes().decode("utf-32-le")
    return [signs[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def fingerprints(block: Block) -> list[str]:
    """The fingerprint of each row's text."""
    rows = len(block.offsets) - 1
    end = np.arange(WINDOW, len(block.data) + 1)
    rolled = hashes(block, Spans(end - WINDOW, end, np.zeros(0, np.int64)))
    level = np.bitwise_count((rolled & (~rolled + np.uint64(1))) - np.uint64(1))
    length = np.diff(block.offsets)
    own = np.maximum(np.log2(np.maximum(length, 1) / MAX_CHUNKS).astype(np.int64) - 2, 0)  # some 256 chunks
    at = np.flatnonzero(level >= np.repeat(own.astype(np.uint8), length)[WINDOW - 1 :])
    level, at = level[at], end[at]
    row = np.searchsorted(block.offsets, at, side="left") - 1  # a cut at a text's end is none
    inside = (at - block.offsets[row] >= WINDOW) & (at < block.offsets[row + 1])
    level, at, row = level[inside], at[inside], row[inside]

    while (many := np.bincount(row[level >= own[row]], minlength=rows) >= MAX_CHUNKS).any():
        own[many] += 1
    fine, coarse = (_signs(block, at[level >= own[row] + k]) for k in (0, 1))
    return [f"{k}:{a}:{b}" for k, a, b in zip(own.tolist(), fine, coarse)]


def with_fingerprints(df: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of ``text_col`` in the column ``name``, which is replaced if there is one."""
    return add_columns(df, text_col, [T.StructField(name, T.StringType())], lambda block: [np.array(fingerprints(block), object)])


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints: from 0 to 1, and 1 for equal ones."""
    part = lambda x, k: F.split_part(x, F.lit(":"), F.lit(k))
    level = lambda x: part(x, 1).cast("int")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.char_length(x), F.char_length(y), F.lit(1))
        return 1 - F.levenshtein(x, y) / longest

    return (
        F.when(a == b, 1.0)
        .when(level(a) == level(b), alike(part(a, 2), part(b, 2)))
        .when(level(a) + 1 == level(b), alike(part(a, 3), part(b, 2)))
        .when(level(a) == level(b) + 1, alike(part(a, 2), part(b, 3)))
        .otherwise(0.0)
    )
