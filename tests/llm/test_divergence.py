"""Divergence of sources against counts and integer arithmetic in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np

from civicscore.llm import divergence
from tests.llm.rows import DOCUMENT_SCHEMA, ODD_TEXTS

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def brute_force(rows, min_docs, top):
    held, used, out = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), []
    for text, lang, source in rows:
        terms = terms_of(text)
        held[lang or ""].update(set(terms))
        used[lang or ""][source or ""].update(terms)
    for lang, sources in used.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept]

        distance = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source in sources:
            pairs = sorted((-sum(map(distance, p[source], p[o])), o.encode()) for o in sources if o != source)
            terms = sorted((-distance(a, b), t.encode()) for t, a, b in zip(kept, p[source], q) if sources[source][t] and a > b)
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def rows_of(df):
    return [(r.text, r.lang, r.source) for r in df.collect()]


def test_odd_rows_equal_brute_force(spark):
    texts = [*ODD_TEXTS * 2, "Ab ab cd", "ab ef ÀB", "cd cd cd àb", "x1y", "ab"] * 2
    langs, sources = ["en", None, "", "de"], ["web", None, "a'b", "web", "ü"]
    rows = [(i, t, langs[i % 4], sources[i % 5], None) for i, t in enumerate(texts)] + [(1, None, "none", s, 0) for s in "ab"]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumnRenamed("n_chars", "term")
    got = sorted(map(tuple, divergence.source_divergence(docs, min_docs=2, top=3).collect()))
    assert got == brute_force(rows_of(docs), 2, 3)
    assert ("none", "a", "pair", "b", 0, 1) in got
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_several_shards_equal_brute_force(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(sf0001 + "/documents.parquet")
    monkeypatch.setattr(divergence, "SHARD_TERMS", 150)
    monkeypatch.setattr(divergence, "MAX_COUNTERS", 100)
    monkeypatch.setattr(divergence, "BLOCK_SHARES", 500)
    got = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    assert got == brute_force(rows_of(docs), 10, 10)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64)
    for n in (0, 1, 2, 63, 5000):
        assert sorted(divergence.PerfectHash.of(keys[:n]).slots(keys[:n]).tolist()) == list(range(n))
