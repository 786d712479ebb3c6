"""A sample of documents that resembles a target: importance resampling on hashed word features.

1. An untrained splitter of the tokenizers library gives the words of the lower-cased text with
   their offsets. Runs of 1 to ``longest`` consecutive words are the features, and a feature's
   CRC-32 names its bucket.
2. The buckets of all documents and of all target texts are counted. A bucket's gain is the log
   ratio of its smoothed shares in the target and in the documents, in thousandths.
3. A document's weight is the sum of its features' gains. Gumbel noise from a hash of its id is
   added, so that the highest scores are a draw without replacement in proportion to the weights,
   and the same in every run.

Words are runs of digits, ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
Null, empty and wordless texts have weight 0 and are drawn only if ``min_words`` is 0. Repeated
rows have equal scores and take places of their own. A null document id is noise of the empty id.
"""

from __future__ import annotations

import math
import re
import sys
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.llm.ranking import with_rank
from civicscore.session import materialize
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters that are split at once. Longer texts are cut between words, which bounds the list of words.
MAX_PIECE = 1 << 20
#: Features whose buckets a task remembers, about 100 bytes each.
MAX_REMEMBERED = 500_000


class Features(NamedTuple):
    """Runs of up to ``longest`` words, hashed into ``buckets``."""

    longest: int = 2
    buckets: int = 10_000


class _Buckets(dict):
    """The bucket of each feature that was met, computed when it is first asked for."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature.encode()) % self.buckets
        return bucket


def _pieces(text: str):
    """The text in pieces of about ``MAX_PIECE`` characters that end between words."""
    start, separator = 0, re.compile(SEPARATORS)
    while len(text) - start > MAX_PIECE:
        cut = separator.search(text, start + MAX_PIECE)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def hashed_features(texts: DataFrame, features: Features) -> DataFrame:
    """``texts`` with ``n_words`` and ``buckets``, those of all features as packed integers, for ``text``."""
    kept = texts.drop("text", "n_words", "buckets")
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "n_words long, buckets binary"])
    dtype = np.min_scalar_type(features.buckets - 1)

    def run(batches):
        from tokenizers import Regex, pre_tokenizers

        splitter = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
        bucket_of = _Buckets(features.buckets)
        for batch in batches:
            counts, packed = [], []
            for text in pc.ascii_lower(batch.column(batch.num_columns - 1)):
                found, tail, n_words = [], [], 0
                for piece in _pieces(text.as_py() or ""):
                    offsets = [pair for _, pair in splitter.pre_tokenize_str(piece)]
                    words = [piece[a:b] for a, b in offsets]
                    found.append(np.fromiter(map(bucket_of.__getitem__, words), dtype, len(words)))
                    n_words += len(words)
                    if features.longest > 1:
                        words = tail + words
                        for n in range(2, features.longest + 1):
                            # Runs that end in this piece; the last words of the piece before may begin them.
                            first = max(0, len(tail) - n + 1)
                            runs = (" ".join(words[i : i + n]) for i in range(first, len(words) - n + 1))
                            found.append(np.fromiter(map(bucket_of.__getitem__, runs), dtype))
                        tail = words[len(words) - features.longest + 1 :] if len(words) >= features.longest else words
                counts.append(n_words)
                packed.append(np.concatenate(found).tobytes())
            new = [pa.array(counts, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*batch.schema.names[:-1], "n_words", "buckets"])

    return texts.select(*kept.columns, "text").mapInArrow(run, fields)


def bucket_counts(hashed: DataFrame, features: Features) -> np.ndarray:
    """How many features of all rows fall into each bucket."""
    dtype = np.min_scalar_type(features.buckets - 1)

    def run(batches):
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), dtype), minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(features.buckets, np.int64)
    for row in hashed.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    n, all_target, all_source = len(target), float(target.sum()), float(source.sum())
    ratio = lambda t, s: (t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))
    return np.array([math.floor(1000 * math.log(ratio(t, s))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, features: Features = Features()) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn: those with
    the highest scores, ties to the smaller id. ``rank`` counts them from 1 and is null for the others.
    """
    hashed = materialize(hashed_features(docs.select(F.col("doc_id").cast("long"), "text"), features))
    gain = gains(bucket_counts(hashed_features(target.select("text"), features), features), bucket_counts(hashed, features))
    dtype = np.min_scalar_type(features.buckets - 1)

    def run(batches):
        for batch in batches:
            found = [np.frombuffer(value.as_py(), dtype) for value in batch.column(2)]
            new = [[len(b) for b in found], [int(gain[b].sum()) for b in found]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, pa.int64()) for c in new)], names=["doc_id", "n_words", "n_features", "weight"])

    weighted = hashed.select("doc_id", "n_words", "buckets").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    may_be_drawn = F.col("n_words") >= min_words
    n_drawn = hashed.where(may_be_drawn).count() * percent // 100
    ranked = with_rank(scored, may_be_drawn.desc(), F.desc("score"), F.asc("doc_id"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of all documents, drawn so that their words resemble those of the benchmark."""
    docs, target = (read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, features=Features(longest=1))
