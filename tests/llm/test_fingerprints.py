"""Fingerprints: cuts and chunks against a plain restatement, and likeness of edited texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicscore.llm import fingerprints as fp
from civicscore.llm.words import blocks
from tests.llm.rows import ODD_TEXTS, documents


def likeness_of(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i long, a string, b string")
    df = fp.with_fingerprints(fp.with_fingerprints(df, "a", "of_a"), "b", "of_b")
    return [r[0] for r in df.orderBy("i").select(fp.likeness(F.col("of_a"), F.col("of_b"))).collect()]


def made_up(rng, words):
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuvwz") for _ in range(rng.randint(2, 9))) for _ in range(words))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        before, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, before + (x != y))
    return row[-1]


def test_fingerprints_do_not_depend_on_neighbours(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(made_up(rng, n) for n in (3, 12, 40, 300, 3000)), "ab " * 5000]
    alone = [fp.fingerprints(b)[0] for t in texts for b in blocks(pa.array([t], pa.string()))]
    got = fp.with_fingerprints(documents(spark, texts).coalesce(1).withColumnRenamed("lang", "Fingerprint")).orderBy("doc_id").collect()
    assert [r.fingerprint for r in got] == alone
    assert all(len(x.split(":")[1]) <= fp.MAX_CHUNKS for x in alone)
    assert [x == "0::" for x in alone] == [not t for t in texts]


def test_likeness_follows_the_edit(spark):
    rng = random.Random(7)
    texts = [made_up(rng, n) for n in (30, 100, 400, 5000) for _ in range(5)]
    cut = lambda t, other: t[: len(t) * 2 // 3] + other[: len(t) // 3]
    others = texts[5:] + texts[:5]
    for got, low, high in (
        (likeness_of(spark, list(zip(texts, texts))), 1, 1),
        (likeness_of(spark, [(t, cut(t, made_up(rng, len(t) // 4))) for t in texts]), 0.4, 0.85),
        (likeness_of(spark, [(t, t[: len(t) // 2] + " put in " + t[len(t) // 2 :]) for t in texts]), 0.8, 1),
        (likeness_of(spark, list(zip(texts, others))), 0, 0.2),
    ):
        assert all(low <= x <= high for x in got), got


def test_likeness_equals_edit_distance_of_chunks(spark):
    rng = random.Random(11)
    text = made_up(rng, 200)
    pairs = [(text, text[:k] + made_up(rng, 30) + text[k + 200 :]) for k in range(0, 1000, 130)] + [("", "a"), (None, "")]
    prints = [[fp.fingerprints(b)[0].split(":") for t in pair for b in blocks(pa.array([t], pa.string()))] for pair in pairs]
    for (a, b), got in zip(prints, likeness_of(spark, pairs)):
        gap = int(a[0]) - int(b[0])
        x, y = a[1 + (gap < 0)], b[1 + (gap > 0)]
        assert abs(gap) <= 1
        assert got == pytest.approx(1.0 if a == b else 1 - edit_distance(x, y) / max(len(x), len(y)))
