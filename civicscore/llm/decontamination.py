"""Documents that hold benchmark items, found by greedy string tiling.

An item and a document that share a seed, ``min_match`` tokens in a row, are tiled: the longest
run of tokens that both hold and that no tile covers yet becomes a tile, again and again, down
to runs of ``min_match``. Runs are found by comparing running Karp-Rabin hashes of one length
at a time. The share of the item's tokens under tiles is its coverage, so passages are found in
any order and with other text in between.

The benchmark is the smaller side, whatever its size: it is taken in blocks of ``BLOCK_TOKENS``
tokens, each of which is sent to all tasks and joined with all documents.

Tokens are runs of letters and digits in any case, so punctuation and line breaks don't matter.
Scripts that put no spaces between words give one token for each character. An item of fewer than
``min_match`` tokens has to be found as a whole, and those of fewer than ``MIN_ITEM``, null texts
among them, match nothing, since such words stand in any text. Repeated items or documents give
repeated rows.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.llm.joins import with_ids
from civicscore.llm.words import NOT_LETTERS, Block, Spans, blocks, hashes, release_memory, shingles, spans
from civicscore.session import materialize
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_TOKENS = 1_000_000
MIN_ITEM = 3
#: Scripts without spaces, by the first two bytes of their characters and the number of bytes:
#: Thai and Lao, Burmese, Khmer, kana and Chinese characters, rarer Chinese characters.
UNSPACED = [(0xE0B8, 0xE0BB, 3), (0xE180, 0xE182, 3), (0xE19E, 0xE19F, 3), (0xE381, 0xE9BF, 3), (0xF0A0, 0xF0B3, 4)]
_RADIX = 0x9E3779B97F4A7C15


def tokens_of(block: Block) -> Spans:
    """The tokens of a block's texts."""
    words = spans(block, NOT_LETTERS)
    lead = np.flatnonzero(block.data[:-1] >= UNSPACED[0][0] >> 8)
    pair = block.data[lead].astype(np.int64) << 8 | block.data[lead + 1]
    cuts = [lead[(pair >= low) & (pair <= high)][:, None] + [0, n] for low, high, n in UNSPACED]
    cuts = np.unique(np.concatenate(cuts))
    if not len(cuts):
        return words
    cuts = cuts[(cuts > 0) & (cuts < len(block.data))]
    inside = cuts[~NOT_LETTERS[block.data[cuts - 1]] & ~NOT_LETTERS[block.data[cuts]]]
    start = np.union1d(words.start, inside)
    return Spans(start, np.union1d(words.end, inside), np.searchsorted(start, block.offsets))


def _running(tokens: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``size`` tokens."""
    up = np.full(len(tokens) + 1, _RADIX, np.uint64)
    down = np.full(len(tokens) + 1, pow(_RADIX, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens * np.cumprod(up, dtype=np.uint64)[:-1], dtype=np.uint64)))
    return (sums[size:] - sums[:-size]) * np.cumprod(down, dtype=np.uint64)[: len(tokens) - size + 1]


def tile(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles (place in item, place in text, length) that greedy string tiling lays, longest first."""
    if min(len(item), len(text)) < min_match:
        return []
    # Every run in common consists of seeds in common; only those stretches of a text matter.
    seed = np.flatnonzero(np.isin(_running(text, min_match), _running(item, min_match)))
    change = np.bincount(seed, minlength=len(text) + 1) - np.bincount(seed + min_match, minlength=len(text) + 1)
    shared = np.cumsum(change[:-1]) > 0
    place = np.flatnonzero(shared | np.concatenate(([False], shared[:-1])))  # and one token to part them
    known = set(item.tolist())
    text = np.where(shared[place], text[place], np.uint64(next(v for v in range(len(item) + 1) if v not in known)))

    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], shared, [0]))))
    tiles, size = [], min(len(item), int((edges[1::2] - edges[::2]).max(initial=0)))
    while size >= min_match:
        longest = 0
        if len(text) >= size:
            in_text: dict[int, list[int]] = {}
            sought = _running(item, size)
            found = _running(text, size)
            for j in np.flatnonzero(np.isin(found, sought)).tolist():
                in_text.setdefault(int(found[j]), []).append(j)
            for i, h in enumerate(sought.tolist()):
                for j in in_text.get(h, ()):
                    if free_item[i : i + size].all() and free_text[j : j + size].all() and (item[i : i + size] == text[j : j + size]).all():
                        free_item[i : i + size] = free_text[j : j + size] = False
                        tiles.append((i, int(place[j]), size))
                        break
        # No run is longer than the free stretches that are left.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free_item, [0]))))
        longest = int((edges[1::2] - edges[::2]).max(initial=0))
        size = min(size - 1, longest)
    return tiles


def _item_tokens(benchmark: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = tokens_of(block)
                lists = pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(hashes(block, words, fold_case=True).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(words.bounds) - 1), lists], names=["item_id", "tokens"])

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, tokens array<long>")


def _tiled(docs: DataFrame, items: list, min_match: int, coverage: float) -> DataFrame:
    """Documents of which tiles cover enough of one of ``items``."""
    tokens = [np.array(r.tokens, np.int64).view(np.uint64) for r in items]
    item_ids = [r.item_id for r in items]
    bounds = np.cumsum([0, *map(len, tokens)])
    sizes = np.array([min(min_match, len(t)) for t in tokens])
    needed = np.array([max(n, math.ceil(coverage * len(t))) for n, t in zip(sizes, tokens)])
    # Seeds by length: those of ``min_match`` tokens, and whole items that are shorter.
    tables = []
    for size in np.unique(sizes).tolist():
        seeds, place = shingles(np.concatenate(tokens), bounds, size)
        item_of = np.searchsorted(bounds, place, side="right") - 1
        seeds, item_of = seeds[sizes[item_of] == size], item_of[sizes[item_of] == size]
        order = np.argsort(seeds, kind="stable")
        maybe = np.zeros(1 << 22, bool)  # most windows of a document are no seed: one look tells
        maybe[seeds & np.uint64(len(maybe) - 1)] = True
        tables.append((size, seeds[order], item_of[order], maybe))

    def shared_seeds(text, word_bounds):
        """Numbers of pairs (row times items plus item), and how many tokens seeds may cover."""
        for size, seeds, item_of, maybe in tables:
            keys, at = shingles(text, word_bounds, size)
            near = np.flatnonzero(maybe[keys & np.uint64(len(maybe) - 1)])
            row = np.searchsorted(word_bounds, at[near], side="right") - 1
            keys, first = np.unique(np.stack((row.astype(np.uint64), keys[near])), axis=1, return_index=True)
            low, high = np.searchsorted(seeds, keys[1]), np.searchsorted(seeds, keys[1], side="right")
            n = high - low
            hits = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            pairs, count = np.unique(np.repeat(row[first], n) * len(items) + item_of[hits], return_counts=True)
            yield pairs, count * size

    def run(batches):
        for batch in batches:
            out = []
            for block in blocks(batch.column(1)):
                words = tokens_of(block)
                text = hashes(block, words, fold_case=True)
                pairs, covered = map(np.concatenate, zip(*shared_seeds(text, words.bounds)))
                for pair in pairs[covered >= needed[pairs % len(items)]].tolist():
                    r, k = divmod(pair, len(items))
                    tiles = tile(tokens[k], text[words.bounds[r] : words.bounds[r + 1]], int(sizes[k]))
                    matched = sum(t[2] for t in tiles)
                    if matched >= needed[k]:
                        out.append((block.first + r, item_ids[k], len(tiles), matched, matched / len(tokens[k])))
            rows, *columns = zip(*out) if out else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            new = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *new], names=["doc_id", "item_id", "n_tiles", "n_matched", "coverage"])
        release_memory()

    return docs.mapInArrow(run, "doc_id long, item_id long, n_tiles long, n_matched long, coverage double")


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id``, ``item_id``, tiles, tokens matched, coverage."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = materialize(_item_tokens(benchmark).where(F.size("tokens") >= min(MIN_ITEM, min_match)))
    total = items.agg(F.sum(F.size("tokens"))).first()[0]
    if not total:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, n_tiles long, n_matched long, coverage double")
    found, n_blocks = None, -(-total // BLOCK_TOKENS)
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "tokens"), F.lit(n_blocks)) == k).collect()
        if block:
            part = _tiled(docs, block, min_match, coverage)
            found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = materialize(find_contamination(docs, benchmark).select("doc_id").distinct())
    return with_ids(docs, found, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark, with the item and its coverage."""
    return find_contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
