"""Toxic spans by a linear-chain conditional random field, and scores of whole documents.

Labels mark documents, so the words to learn from are labelled first: words and word beginnings
that are far more common in toxic documents are *evidence*, and evidence in a toxic document is
a toxic word. The field has two states and learns how strongly evidence, its absence and the
state of the word before speak for a toxic word. All words without evidence share one
potential, so the chain passes from one evidence word to the next in a single step, however
many words lie between, and the marginals of the forward-backward pass are exact for whole
texts.

The marginals locate the spans. Their sum and maximum and the text's length give the document's
score through a logistic regression.

Training takes at most ``max_documents`` labelled documents, chosen by a hash of their ids.
Null and empty texts have no words and get the score of such a text. Labels of unknown
documents, null labels and documents without labels are not learned from. Without any toxic
document in the training data all scores are 0.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.llm.joins import with_ids
from civicscore.llm.words import NOT_LETTERS, Block, Spans, blocks, hashes, mixed, spans
from civicscore.session import materialize
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DOCUMENTS = 20_000
BEGINNINGS = (5, 6, 7)  # bytes


class Model(NamedTuple):
    keys: np.ndarray  # evidence, sorted
    strength: np.ndarray  # its log odds
    chain: np.ndarray  # potentials: evidence offset and slope, other words, into, out of and within a span
    score: np.ndarray  # weights of a document's features


def _evidence_keys(block: Block, words: Spans) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys of whole words and of their beginnings, with the numbers of the words that have them."""
    out = [(np.arange(len(words.start)), hashes(block, words, fold_case=True))]
    for n in BEGINNINGS:
        long = np.flatnonzero(words.end - words.start > n)
        start = words.start[long]
        out.append((long, mixed(hashes(block, Spans(start, start + n, words.bounds), fold_case=True) + np.uint64(n))))
    return out


def _find_evidence(block: Block, keys: np.ndarray, strength: np.ndarray, maybe: np.ndarray):
    """Evidence words: their numbers, strengths, and the words of the block."""
    words = spans(block, NOT_LETTERS)
    best = np.full(len(words.start), -np.inf)
    for word, key in _evidence_keys(block, words):
        near = maybe[key & np.uint64(len(maybe) - 1)]
        word, key = word[near], key[near]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        same = keys[at] == key
        best[word[same]] = np.maximum(best[word[same]], strength[at[same]])
    found = np.flatnonzero(best > -np.inf)
    return found, best[found], words


def _bitmap(keys: np.ndarray) -> np.ndarray:
    maybe = np.zeros(1 << 20, bool)
    maybe[keys & np.uint64(len(maybe) - 1)] = True
    return maybe


class Chains(NamedTuple):
    """Evidence words of several texts: strength, other words before each, bounds by text, other words at the end."""

    strength: np.ndarray
    gap: np.ndarray
    bounds: np.ndarray
    tail: np.ndarray


def _chains(found: np.ndarray, strength: np.ndarray, words: Spans) -> Chains:
    bounds = np.searchsorted(found, words.bounds)
    before = np.concatenate(([-1], found[:-1]))
    first = bounds[:-1][np.diff(bounds) > 0]
    row_start = words.bounds[:-1][np.diff(bounds) > 0]
    before[first] = row_start - 1
    last = np.where(np.diff(bounds) > 0, found[np.maximum(bounds[1:] - 1, 0)] if len(found) else 0, words.bounds[:-1] - 1)
    return Chains(strength, found - before - 1, bounds, words.bounds[1:] - 1 - last)


def forward_backward(chains: Chains, chain: np.ndarray) -> tuple[np.ndarray, float]:
    """The chance that each evidence word is toxic, and the log of the sum over all labellings."""
    offset, slope, other, enter, leave, stay = chain
    step = np.array([[1.0, np.exp(enter)], [np.exp(leave), np.exp(stay)]])
    values, right = np.linalg.eig(step * [1.0, np.exp(other)])
    order = np.argsort(-values)
    values, right = values[order], right[:, order]
    left = np.linalg.inv(right)
    lasting, fading = np.outer(right[:, 0], left[0]), np.outer(right[:, 1], left[1])
    ratio = values[1] / values[0]
    skip = lambda x, n, t=False: x @ (lasting.T if t else lasting) + (ratio**n)[:, None] * (x @ (fading.T if t else fading))

    counts = np.diff(chains.bounds)
    texts = np.argsort(-counts, kind="stable")
    start, counts = chains.bounds[:-1][texts], counts[texts]
    active = [int(np.searchsorted(-counts, -j, side="left")) for j in range(int(counts.max(initial=0)))]
    toxic = np.exp(np.clip(offset + slope * chains.strength, -30, 30))
    ahead, total = np.zeros((len(toxic), 2)), 0.0
    state = np.tile([1.0, 0.0], (len(texts), 1))
    for j, n in enumerate(active):
        i = start[:n] + j
        x = skip(state[:n], chains.gap[i]) @ step
        x[:, 1] *= toxic[i]
        norm = x.sum(axis=1)
        total += np.log(norm).sum()
        state[:n] = ahead[i] = x / norm[:, None]
    total += np.log(skip(state, chains.tail[texts]).sum(axis=1)).sum()
    total += np.log(values[0]) * (chains.gap.sum() + chains.tail.sum())
    behind, state = np.zeros_like(ahead), skip(np.ones((len(texts), 2)), chains.tail[texts], True)
    for j in range(len(active) - 1, -1, -1):
        n = active[j]
        i = start[:n] + j
        behind[i] = state[:n]
        x = state[:n] * np.stack((np.ones(n), toxic[i]), axis=1) @ step.T
        x = skip(x, chains.gap[i], True)
        state[:n] = x / x.sum(axis=1)[:, None]
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), total


def _likelihood(chains: Chains, toxic: np.ndarray, chain: np.ndarray) -> float:
    """Log likelihood of labelled words: ``toxic`` for evidence, none for others."""
    offset, slope, _, enter, leave, stay = chain
    before = np.concatenate(([False], toxic[:-1])) & (chains.gap == 0)
    before[chains.bounds[:-1][np.diff(chains.bounds) > 0]] = False
    ends = np.concatenate((toxic[:-1] & ((chains.gap[1:] > 0)), toxic[-1:]))
    last = chains.bounds[1:][np.diff(chains.bounds) > 0] - 1
    ends[last] = toxic[last] & (chains.tail[np.diff(chains.bounds) > 0] > 0)
    gold = (offset + slope * chains.strength)[toxic].sum() + enter * (toxic & ~before).sum() + stay * (toxic & before).sum()
    gold += leave * (ends.sum() + (before & ~toxic).sum())
    return gold - forward_backward(chains, chain)[1]


def fit_chain(chains: Chains, toxic: np.ndarray, steps: int = 40) -> np.ndarray:
    """Potentials of highest likelihood with a weak prior, by gradient steps of adapted size."""
    chain = np.array([-1.0, 0.5, -3.0, -2.0, -0.5, 0.0])
    n = max(1, len(toxic))
    value = lambda c: _likelihood(chains, toxic, c) / n - 1e-3 * (c**2).sum()
    size, before = np.full(6, 0.3), np.zeros(6)
    for _ in range(steps):
        slope = np.array([value(chain + d) - value(chain - d) for d in np.eye(6) * 1e-4])
        size *= np.where(slope * before > 0, 1.2, np.where(slope * before < 0, 0.5, 1.0))
        chain = np.clip(chain + np.sign(slope) * size, -12, 12)
        before = slope
    return chain


def _features(marginals: np.ndarray, chains: Chains, n_words: np.ndarray) -> np.ndarray:
    """Of each text: a constant, and measures of its toxic words and length."""
    rows = len(n_words)
    row = np.repeat(np.arange(rows), np.diff(chains.bounds))
    expected = np.bincount(row, marginals, rows)
    highest = np.zeros(rows)
    np.maximum.at(highest, row, marginals)
    return np.stack((np.ones(rows), np.log1p(expected), highest, np.log1p(100 * expected / np.maximum(n_words, 20)), np.log1p(n_words) / 5), axis=1)


def _fit_score(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a weak prior."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> Model | None:
    """Learn from ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``toxic``); None if none is toxic."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = materialize(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = materialize(with_ids(docs.select("doc_id", "text"), chosen, "inner").select("text", "toxic"))
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(1):
        return None

    def keys(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for block in blocks(batch.column(0)):
                words = spans(block, NOT_LETTERS)
                row = words.row
                found = np.concatenate([np.stack((row[word].astype(np.uint64), key)) for word, key in _evidence_keys(block, words)], axis=1)
                found = found[:, np.lexsort(found)]
                found = found[:, np.concatenate(([True], (found[:, 1:] != found[:, :-1]).any(axis=0)))] if found.shape[1] else found
                key, at = np.unique(found[1], return_inverse=True)
                is_toxic = toxic[block.first + found[0].astype(np.int64)]
                counts = [np.bincount(at, is_toxic == k, len(key)).astype(np.int64) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *map(pa.array, counts)], names=["key", "clean", "toxic"])

    counts = sample.mapInArrow(keys, "key long, clean long, toxic long").groupBy("key").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.1) / n[1]) - F.log((F.col("clean") + 0.1) / max(1, n.get(0, 0)))
    strong = counts.withColumn("odds", odds).where(f"odds > 1.5 and toxic >= {max(3, n[1] // 200)}")
    rows = strong.collect()  # words that recur in the bounded sample
    if not rows:
        return None
    key = np.array([r.key for r in rows], np.int64).view(np.uint64)
    order = np.argsort(key)
    key, strength = key[order], np.array([r.odds for r in rows])[order]
    maybe = _bitmap(key)

    def evidence(batches):
        for batch in batches:
            for block in blocks(batch.column(0)):
                found, strengths, words = _find_evidence(block, key, strength, maybe)
                c = _chains(found, strengths, words)
                toxic = batch.column(1).slice(block.first, len(c.tail))
                lists = [pa.ListArray.from_arrays(pa.array(c.bounds.astype(np.int32)), pa.array(v)) for v in (c.strength, c.gap)]
                yield pa.RecordBatch.from_arrays([toxic, *lists, pa.array(c.tail), pa.array(words.counts)], names=["toxic", "strength", "gap", "tail", "n_words"])

    data = sample.mapInArrow(evidence, "toxic long, strength array<double>, gap array<long>, tail long, n_words long").toArrow()
    toxic, n_words = data["toxic"].to_numpy(), data["n_words"].to_numpy()
    flat = lambda c: np.concatenate([*(np.array(x) for x in data[c].to_pylist()), []])
    bounds = np.cumsum([0, *map(len, data["gap"].to_pylist())])
    chains = Chains(flat("strength"), flat("gap").astype(np.int64), bounds, data["tail"].to_numpy())
    chain = fit_chain(chains, np.repeat(toxic == 1, np.diff(bounds)))
    return Model(key, strength, chain, _fit_score(_features(forward_backward(chains, chain)[0], chains, n_words), toxic))


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and ``spans``: byte offsets of toxic words, adjacent ones joined."""
    schema = "doc_id long, score double, spans array<struct<start:long,end:long>>"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))
    maybe = _bitmap(model.keys)

    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                found, strength, words = _find_evidence(block, model.keys, model.strength, maybe)
                chains = _chains(found, strength, words)
                marginals, _ = forward_backward(chains, model.chain)
                x = _features(marginals, chains, words.counts)
                score = 1 / (1 + np.exp(-np.clip(x @ model.score, -30, 30)))
                bad = marginals >= 0.5
                word = found[bad]
                row = np.repeat(np.arange(len(score)), np.diff(chains.bounds))[bad]
                opens = np.concatenate(([True], (np.diff(word) > 1) | (np.diff(row) > 0)))[: len(word)]
                closes = np.concatenate((opens[1:], [True]))[: len(word)]
                places = [pa.array(words.start[word[opens]] - block.offsets[row[opens]]), pa.array(words.end[word[closes]] - block.offsets[row[closes]])]
                bounds = np.searchsorted(row[opens], np.arange(len(score) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(places, ["start", "end"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(score)), pa.array(score), lists], names=["doc_id", "score", "spans"])

    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of them, by a checksum of the id, is held out of training."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_texts(docs, fit(docs, labels.where(~held_out).select("doc_id", "toxic")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")
