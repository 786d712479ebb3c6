"""Documents packed into training sequences of equal length and similar cost.

Within a packed sequence attention stays inside each document, so a piece of *n* tokens costs
``n * linear + n * n * quadratic``. Each task takes its documents in pools of about
``POOL_TOKENS`` tokens. A pool gets just the sequences that its tokens fill; pieces go, in
descending order, to the sequence of lowest cost with room for them, and only where none of the
pool has room, a piece is cut to fill the cheapest. So every sequence of a pool is full
but for one. No data is shuffled, and memory is bounded by the pool and its longest text.

A null or empty text consists of the end token alone; repeated rows are packed as often as
they occur.
"""

from __future__ import annotations

import heapq
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.llm.tokens import encoder, read_tokenizer, tokenizer_path, with_end_token
from civicscore.llm.words import blocks, release_memory
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POOL_TOKENS = 1 << 20
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Cost(NamedTuple):
    """Relative cost of a token and of a pair of tokens that attend to each other."""

    linear: float = 1.0
    quadratic: float = 1 / 4096

    def of(self, n: int) -> float:
        return n * self.linear + n * n * self.quadratic


def assign(lengths: list[int], size: int, cost: Cost) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each token of each document once."""
    pieces, out, sequence = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):
            out.append((doc, start, size, sequence, 0))
            sequence += 1
        if n % size:
            pieces.append((-(n % size), doc, n - n % size))
    total = -sum(p[0] for p in pieces)
    # Rooms add up to the tokens that are left.
    rooms = np.minimum(size, total - size * np.arange(-(-total // size)))
    filled, spent = np.zeros_like(rooms), np.zeros(len(rooms))
    heapq.heapify(pieces)
    while pieces:
        n, doc, start = heapq.heappop(pieces)
        n = -n
        fits = rooms >= n
        k = int(np.argmin(np.where(fits if fits.any() else rooms > 0, spent, np.inf)))
        put = min(n, int(rooms[k]))
        out.append((doc, start, put, sequence + k, int(filled[k])))
        if put < n:
            heapq.heappush(pieces, (put - n, doc, start + put))
        rooms[k] -= put
        filled[k] += put
        spent[k] += cost.of(put)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, cost: Cost = Cost()) -> DataFrame:
    """One row for each piece of a document: its place in the document and in its sequence, and its ids.

    ``tokenizer`` is the path of a tokenizer file. ``ids`` are little-endian unsigned 32-bit
    integers; ``doc_tokens`` counts the document's ids with the end token. Sequence ids are
    unique, not gapless.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches):
        encode = encoder(definition).encode
        sequence = TaskContext.get().partitionId() << 33
        pool, waiting = [], 0

        def packed():
            nonlocal sequence
            rows = assign([len(ids) for _, ids in pool], size, cost)
            rows.sort(key=lambda r: (r[3], r[4]))
            columns = [[pool[d][0] for d, *_ in rows], *([r[k] for r in rows] for k in (1, 2))]
            columns += [[len(pool[d][1]) for d, *_ in rows], [sequence + r[3] for r in rows], [r[4] for r in rows]]
            ids = [pool[d][1][s : s + n].tobytes() for d, s, n, *_ in rows]
            sequence += 1 + max(r[3] for r in rows)
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], names=names)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for block in blocks(batch.column(1)):
                ids, bounds = with_end_token(*encode(block), end_id)
                for k in range(len(bounds) - 1):
                    pool.append((doc_ids[block.first + k], ids[bounds[k] : bounds[k + 1]].astype("<u4")))
                waiting += len(ids)
                if waiting >= POOL_TOKENS:
                    yield packed()
                    pool, waiting = [], 0
        if pool:
            yield packed()
        pool = []
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
