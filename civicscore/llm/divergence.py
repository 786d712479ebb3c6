"""How the sources of a language differ in the terms they use.

1. Terms are counted by the number of documents that hold them, and each language keeps those
   in at least ``min_docs``. These counts are exact.
2. The kept terms are taken in shards of ``SHARD_TERMS``. A shard has one minimal perfect hash
   a language, which gives every term a slot of its own without gaps, and is sent to all
   tasks. A hash also answers for terms it wasn't made for, so the term stored in the slot is
   compared. Each task then adds up occurrences in one dense array per group, a source in a
   language. The documents are read once for every shard.
3. From the counts follow smoothed shares ``p`` in parts per billion, and the distance
   ``(p - q)**2 / (p + q)`` between two shares of a term, rounded down. All of it is exact
   integer arithmetic. Distances between sources are summed over blocks of terms.

Terms are runs of ASCII letters and of characters beyond ASCII; only A-Z are lower-cased. Null
texts hold no terms, and null languages and sources are empty strings. Repeated rows count as
often as they occur. A source without kept terms has equal shares of all of them.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicscore.llm.words import Block, Spans, blocks, hashes, mixed, spans
from civicscore.session import materialize
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kept terms that are sent to the tasks at once, about 30 bytes each.
SHARD_TERMS = 4_000_000
#: Counters a task holds before it hands them on, 8 bytes each.
MAX_COUNTERS = 1 << 23
#: Shares of one block of terms, over all sources of a language.
BLOCK_SHARES = 1 << 18

NOT_IN_TERMS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _bytes_at(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of many runs, one behind the other."""
    before = np.cumsum(length) - length
    return data[np.repeat(start - before, length) + np.arange(int(length.sum()))]


def _strings(block: Block, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Runs of a block as lower-cased strings."""
    offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int32)
    data = _LOWER[_bytes_at(block.data, start, end - start)]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data))


class PerfectHash(NamedTuple):
    """A minimal perfect hash of distinct 64-bit keys: ``n`` keys get the slots 0 to ``n - 1``.

    Each level marks the places that exactly one key falls on; keys that share a place go on to
    the next level. A key's slot is the number of marks before its own.
    """

    levels: list[tuple[int, np.ndarray, np.ndarray]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mixed(keys + np.uint64((level + 1) * 0xD1B54A32D192ED03 % 2**64)) % np.uint64(size)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, before = [], 0
        while len(keys):
            size = -(-len(keys) * 3 // 128) * 64  # half as many places again as keys
            place = cls._place(keys, len(levels), size).astype(np.int64)
            marks = np.bincount(place, minlength=size) == 1
            words = np.packbits(marks, bitorder="little").view("<u8")
            ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            levels.append((size, words, before + ranks - np.bitwise_count(words)))
            before += int(ranks[-1])
            keys = keys[~marks[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for keys that the hash wasn't made for."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (size, words, ranks) in enumerate(self.levels):
            place = self._place(keys[left], level, size)
            word, bit = words[place >> np.uint64(6)], place & np.uint64(63)
            marked = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[marked]] = (ranks[place >> np.uint64(6)] + np.bitwise_count(lower))[marked]
            left = left[~marked]
        return out


class Terms(NamedTuple):
    """Terms by the slots of a perfect hash: term ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    hash: PerfectHash
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array) -> Terms:
        keys = []
        for block in blocks(terms):
            keys.append(hashes(block, Spans(block.offsets[:-1], block.offsets[1:], np.arange(len(block.offsets)))))
        keys = np.concatenate(keys)
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two terms have the same 64-bit hash")
        found = PerfectHash.of(keys)
        ordered = terms.cast(pa.large_string()).take(pa.array(np.argsort(found.slots(keys))))
        offsets = np.frombuffer(ordered.buffers()[1], np.int64)[: len(ordered) + 1].copy()
        return cls(found, np.frombuffer(ordered.buffers()[2], np.uint8)[: offsets[-1]].copy(), offsets)

    def slots(self, block: Block, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The slot of each run of a block, by its hash; -1 if the run is no stored term."""
        slots = self.hash.slots(keys)
        at = np.flatnonzero(slots >= 0)
        at = at[np.diff(self.offsets)[slots[at]] == (end - start)[at]]
        length = (end - start)[at]
        stored, own = _bytes_at(self.data, self.offsets[slots[at]], length), _LOWER[_bytes_at(block.data, start[at], length)]
        differs = np.concatenate(([0], np.cumsum(stored != own)))[np.concatenate(([0], np.cumsum(length)))]
        out = np.full(len(keys), -1)
        equal = at[np.diff(differs) == 0]
        out[equal] = slots[equal]
        return out

    def strings(self, slots: np.ndarray) -> pa.Array:
        length = np.diff(self.offsets)[slots]
        offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
        return pa.StringArray.from_buffers(len(slots), pa.py_buffer(offsets), pa.py_buffer(_bytes_at(self.data, self.offsets[slots], length)))


def _codes(values: pa.Array) -> tuple[np.ndarray, list[str]]:
    coded = values.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang`` and ``term`` for each term in at least ``min_docs`` documents of a language."""

    def run(batches):
        for batch in batches:
            of_row, langs = _codes(batch.column(0))
            for block in blocks(batch.column(1)):
                words = spans(block, NOT_IN_TERMS)
                keys, row = hashes(block, words, fold_case=True), words.row
                _, first = np.unique(mixed(keys + row.astype(np.uint64)), return_index=True)  # a term once a document
                lang = of_row[block.first + row[first]]
                for code in np.unique(lang).tolist():
                    of_lang = first[lang == code]
                    _, at, n = np.unique(keys[of_lang], return_index=True, return_counts=True)
                    terms = _strings(block, words.start[of_lang[at]], words.end[of_lang[at]])
                    yield pa.RecordBatch.from_arrays([pa.array([langs[code]] * len(at)), terms, pa.array(n)], names=["lang", "term", "n"])

    found = docs.select("lang", "text").mapInArrow(run, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def _count(docs: DataFrame, shard: dict[str, Terms]) -> DataFrame:
    """``lang``, ``source``, ``term`` and the occurrences ``n`` of a shard's terms, partly added up."""

    def run(batches):
        counters: dict[tuple[str, str], np.ndarray] = {}

        def counted():
            for (lang, source), counts in counters.items():
                used = np.flatnonzero(counts)
                names = [pa.array([name] * len(used), pa.string()) for name in (lang, source)]
                yield pa.RecordBatch.from_arrays([*names, shard[lang].strings(used), pa.array(counts[used])], names=["lang", "source", "term", "n"])
            counters.clear()

        for batch in batches:
            lang_of, langs = _codes(batch.column(0))
            source_of, sources = _codes(batch.column(1))
            for block in blocks(batch.column(2)):
                words = spans(block, NOT_IN_TERMS)
                row = words.row + block.first
                keys, first, term = np.unique(hashes(block, words, fold_case=True), return_index=True, return_inverse=True)
                group = lang_of[row].astype(np.int64) * len(sources) + source_of[row]
                order = np.argsort(group, kind="stable")
                starts = np.flatnonzero(np.diff(group[order], prepend=-1))
                slots: dict[str, np.ndarray] = {}
                for a, b in zip(starts, [*starts[1:], len(order)]):
                    lang, source = langs[group[order[a]] // len(sources)], sources[group[order[a]] % len(sources)]
                    if lang not in shard:
                        continue
                    if lang not in slots:
                        slots[lang] = shard[lang].slots(block, keys, words.start[first], words.end[first])
                    if (lang, source) not in counters:
                        if sum(map(len, counters.values())) > MAX_COUNTERS:
                            yield from counted()
                        counters[lang, source] = np.zeros(len(shard[lang].offsets) - 1, np.int64)
                    found = slots[lang][term[order[a:b]]]
                    np.add.at(counters[lang, source], found[found >= 0], 1)
        yield from counted()

    return docs.mapInArrow(run, "lang string, source string, term string, n long")


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each source uses each of the written ``terms`` (``lang``, ``term``), where it does: ``n``."""
    total = terms.count()
    n_shards = max(1, -(-total // SHARD_TERMS))
    counts = None
    for k in range(n_shards):
        rows = terms.where(F.pmod(F.xxhash64("lang", "term"), F.lit(n_shards)) == k).toArrow().combine_chunks()
        lang_of, langs = _codes(rows.column("lang").combine_chunks()) if rows.num_rows else ([], [])
        shard = {lang: Terms.of(rows.column("term").combine_chunks().filter(pa.array(lang_of == i))) for i, lang in enumerate(langs)}
        part = _count(docs, shard)
        counts = part if counts is None else counts.union(part)
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def _pair_distances(blocks_of_terms: DataFrame) -> DataFrame:
    """Distances of all pairs of sources, summed over each block of terms.

    A row holds the language's ``sources`` with the share ``unused`` that each gives a term it
    doesn't use, and the ``cells`` (source, term, share) of one block.
    """

    def run(batches):
        for batch in batches:
            for lang, sources, cells in zip(*(batch.column(k) for k in range(3))):
                names, unused = (sources.values.field(k) for k in range(2))
                n = len(names)
                cells = cells.values
                total = np.zeros((n, n), np.int64)
                if cells is not None and len(cells):
                    source = pa.compute.index_in(cells.field(0), names).to_numpy()
                    term, width = np.unique(cells.field(1).to_numpy(), return_inverse=True)[1], 0
                    width = int(term.max()) + 1
                    share = np.repeat(unused.to_numpy()[:, None], width, axis=1)
                    share[source, term] = cells.field(2).to_numpy()
                    for i in range(n):
                        total[i] = ((share[i] - share) ** 2 // (share[i] + share)).sum(axis=1)
                a, b = np.nonzero(~np.eye(n, dtype=bool))
                columns = [pa.array([lang.as_py()] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(total[a, b])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    return blocks_of_terms.mapInArrow(run, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` has ``text``, ``lang`` and ``source``. Rows with ``part`` ``pair`` give the summed
    distance ``value`` to each other source ``item``, those with ``term`` the ``top`` terms that the
    source uses more than its language does. ``rank`` counts from 1, the largest value first.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = materialize(kept_terms(docs, min_docs))
    counts = materialize(term_counts(docs, terms))

    share = lambda n, total: F.expr(f"1 + (1000000000 * cast({n} as decimal(20, 0))) div ({total} + 2 * kept)")
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = groups.select("lang", "source", F.coalesce("used", F.lit(0)).alias("used"), F.coalesce("kept", F.lit(0)).alias("kept"))
    groups = materialize(groups.withColumn("unused", F.when(F.col("kept") > 0, share("2", "used")).otherwise(0)))
    langs = groups.groupBy("lang").agg(F.sum("used").alias("lang_used"), F.count("*").alias("n_sources"))

    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"))
    cells = counts.join(groups, ["lang", "source"]).withColumn("p", share("n + 2", "used"))

    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") * F.col("n_sources") / BLOCK_SHARES)).alias("block")
    cell = F.struct("source", F.xxhash64("term").alias("term"), "p")
    by_block = cells.join(langs, "lang").groupBy("lang", block).agg(F.collect_list(cell).alias("cells"))
    sources = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "unused")).alias("sources"))
    pairs = _pair_distances(sources.join(by_block, "lang", "left").select("lang", "sources", "cells"))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    best = cells.join(in_lang, ["lang", "term"]).join(langs, "lang").withColumn("q", share("in_lang + 2", "lang_used")).where("p > q")
    best = best.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return pairs.select(*columns("pair")).union(best.select(*columns("term")).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of all documents differ within each language."""
    return source_divergence(read_table(spark, source_dir, "documents"))
