"""Words of a batch of texts as numpy arrays of positions and hashes.

Tasks receive texts in Arrow batches, whose strings lie one behind the other in a byte
buffer. Splitting and hashing that buffer as a whole costs about a tenth of making Python
strings, and memory stays bounded because a batch is taken in blocks of about
``BLOCK_BYTES``. (A single longer text makes a block of its own.)
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Functions below run in Python workers; ship them with the task so that workers need
# numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 12

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: The same and ASCII punctuation, for comparing wording only.
NOT_LETTERS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LINE_FEED = np.arange(256) == 0x0A

_STEP = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Texts of consecutive rows: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Number of set bytes in each row's text."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.offsets])


class Spans(NamedTuple):
    """Runs of bytes: where each starts and ends, and how many started before each row."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts (null: empty) in blocks of about ``size`` bytes and at most ``BLOCK_ROWS`` rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1
        j = min(max(j, i + 1), i + BLOCK_ROWS, len(texts))
        yield Block(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def spans(block: Block, separators: np.ndarray = WHITE_SPACE) -> Spans:
    """Maximal runs of bytes that are no separators; no run crosses from one row to the next."""
    inside = np.concatenate(([False], ~separators[block.data], [False]))
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = block.offsets[1:-1]  # rows that touch
    cut = edges[inside[edges] & inside[edges + 1]]
    begins[cut] = ends[cut] = True
    start = np.flatnonzero(begins)
    return Spans(start, np.flatnonzero(ends), np.searchsorted(start, block.offsets))


def lines(block: Block) -> Spans:
    """Lines between line feeds, empty ones included."""
    feeds = np.flatnonzero(LINE_FEED[block.data])
    start = np.sort(np.concatenate((block.offsets[:-1], feeds + 1)), kind="stable")
    row_of = np.concatenate((np.arange(len(block.offsets) - 1), np.searchsorted(block.offsets, feeds, side="right") - 1))
    bounds = np.concatenate(([0], np.cumsum(np.bincount(row_of, minlength=len(block.offsets) - 1))))
    end = np.concatenate((start[1:] - 1, [0]))
    last = bounds[1:] - 1
    end[last] = block.offsets[1:]
    return Spans(start, end, bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """The bits of 64-bit numbers stirred, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(block: Block, runs: Spans, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each run's bytes; ``fold_case`` reads A-Z as a-z.

    A run's hash is the sum of a code for each byte times a power for its place, so one
    running sum over the block serves all runs.
    """
    n = len(block.data) + 1
    if len(_powers["up"]) < n:
        inverse = pow(_STEP, -1, 2**64)
        for key, step in (("up", _STEP), ("down", inverse)):
            steps = np.full(n, step, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(n, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[block.data] * _powers["up"][: n - 1], out=sums[1:])
    return mixed((sums[runs.end] - sums[runs.start]) * _powers["down"][runs.start])


def shingles(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within a row, and the place of each one's first word."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = (h + word_hashes[k : k + n]) * np.uint64(_STEP)
    within = np.ones(n, bool)
    for k in range(1, size):  # windows that begin k words before the end of their row
        last = bounds[1:] - k
        within[last[(last >= 0) & (last < n)]] = False
    place = np.flatnonzero(within)
    return mixed(h[place]), place


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    Python workers outlive their tasks, and allocators keep what a task has freed. Without this,
    a worker holds the peak of every kind of task it ever ran.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _column(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    places = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(places), pa.array(values.ravel()))


def add_columns(df: DataFrame, text_col: str, fields: list[T.StructField], measure) -> DataFrame:
    """``df`` with a column for each of ``fields``, computed block by block from the texts.

    ``measure`` takes a :class:`Block` and returns one array a field; a two-dimensional one
    makes a column of lists. Columns of ``df`` that have a field's name are replaced.
    """
    names = {f.name.lower() for f in fields}
    kept = df.drop(*[c for c in df.columns if c.lower() in names and c != text_col])
    if text_col.lower() in names:
        raise ValueError(f"the text column can't be called {text_col}")
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = [measure(b) for b in blocks(batch.column(batch.schema.get_field_index(text_col)))]
            new = [_column(np.concatenate(p)) for p in zip(*parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *[f.name for f in fields]])
        release_memory()

    return kept.mapInArrow(run, schema)
