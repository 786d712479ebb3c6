"""Importance resampling against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

from civicscore.llm import resampling
from civicscore.llm.resampling import Features
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features_of(text, features):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, features.longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % features.buckets for r in runs]


def brute_force(docs, target, percent, min_words, features):
    found = {i: features_of(t, features) for i, t in docs}
    source = Counter(b for _, buckets in found.values() for b in buckets)
    wanted = Counter(b for t in target for b in features_of(t, features)[1])
    s, t, n = sum(source.values()), sum(wanted.values()), features.buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + n) / ((source[b] + 1) * (t + n)))) for b in range(n)]
    rows, order = {}, []
    for i, (n_words, buckets) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows[i] = (i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
        if n_words >= min_words:
            order.append((-rows[i][3], i))
    rank = {i: k + 1 for k, (_, i) in enumerate(sorted(order)[: len(order) * percent // 100])}
    return [(*rows[i], rank.get(i)) for i in sorted(rows)]


def test_given_documents_equal_brute_force(spark, sf0001):
    docs, target = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], 10, 20, Features(1))
    assert sorted(map(tuple, resampling.documents_like_benchmark(spark, sf0001).collect()), key=lambda r: r[0]) == expected


def test_word_runs_of_odd_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(resampling, "MAX_PIECE", 10)
    texts = [*ODD_TEXTS, "One two, THREE four five six seven-eight  nine", "É é1 2 3 4 5 6 7 8 9 0 a b c", "one two"]
    docs, target = documents(spark, texts), documents(spark, ["one two three", None, "five six"])
    for features in (Features(3, 50), Features(2, 70_000)):
        got = resampling.resample(docs.withColumnRenamed("lang", "weight"), target, percent=50, min_words=0, features=features)
        expected = brute_force(list(enumerate(texts)), ["one two three", None, "five six"], 50, 0, features)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected
    assert resampling.resample(docs.limit(0), target).collect() == []


def test_repeated_rows_take_places_of_their_own(spark):
    docs = documents(spark, ["a b c"]).union(documents(spark, ["a b c"])).union(documents(spark, ["d"]).selectExpr("null", "text", "lang", "source", "n_chars"))
    got = resampling.resample(docs, docs, percent=100, min_words=1).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3]
    assert len({r.score for r in got if r.doc_id == 0}) == 1
