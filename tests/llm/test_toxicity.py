"""Toxic spans: exact marginals, located words, held-out accuracy."""

import itertools
import random

import numpy as np

from civicscore.llm import toxicity as tx
from tests.llm.rows import ODD_TEXTS, documents


def all_labellings(words, chain):
    """Marginals and log partition by summing over every labelling; ``words`` has None for no evidence."""
    offset, slope, other, enter, leave, stay = chain
    weights = {}
    for ys in itertools.product((0, 1), repeat=len(words)):
        score, before = 0.0, 0
        for y, w in zip(ys, words):
            score += {(0, 0): 0, (0, 1): enter, (1, 0): leave, (1, 1): stay}[before, y]
            score += y * (other if w is None else offset + slope * w)
            before = y
        weights[ys] = np.exp(score)
    total = sum(weights.values())
    return [sum(v for ys, v in weights.items() if ys[i]) / total for i, w in enumerate(words) if w is not None], np.log(total)


def test_marginals_equal_a_sum_over_all_labellings():
    rng = random.Random(4)
    chain = np.array([0.3, 0.7, -1.1, -0.8, -0.2, 0.4])
    texts = [[rng.choice((None, None, 0.5, 2.0)) for _ in range(n)] for n in (0, 1, 3, 7, 9, 5)]
    flat = [w for t in texts for w in t]
    found = np.array([i for i, w in enumerate(flat) if w is not None])
    bounds = np.cumsum([0, *map(len, texts)])
    words = tx.Spans(np.arange(len(flat)), np.arange(len(flat)), bounds)
    got, total = tx.forward_backward(tx._chains(found, np.array([flat[i] for i in found]), words), chain)
    want = [all_labellings(t, chain) for t in texts]
    assert np.allclose(got, [m for ms, _ in want for m in ms])
    assert np.isclose(total, sum(t for _, t in want))


def test_insults_are_located_and_scored(spark):
    """Made-up texts; the insults are invented words."""
    rng = random.Random(9)
    say = lambda n: [rng.choice(["calm", "river", "stone", "green", "walks", "under", "light"]) for _ in range(n)]
    texts, labels = [], []
    for i in range(400):
        words = say(rng.randint(20, 60))
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zorkhead", "Blimfool", "grotlump"]))
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, texts)
    model = tx.fit(docs, spark.createDataFrame([*labels[:300], (1, None), (None, 1), (9999, 1)], "doc_id long, toxic int"))
    new = documents(spark, [*texts[300:], "a grotlump, BLIMFOOL! and zorkhead grotlump", *ODD_TEXTS], first_id=300)
    rows = {r.doc_id: r for r in tx.score_texts(new, model).collect()}
    assert all((rows[i].score >= 0.7) == bool(y) for i, y in labels[300:])
    spans = [(s.start, s.end) for s in rows[400].spans]
    assert spans == [(2, 20), (26, 43)]
    assert len(rows) == 101 + len(ODD_TEXTS) and all(0 <= rows[401 + i].score < 0.7 for i in range(len(ODD_TEXTS)))
    assert tx.score_texts(new.limit(0), model).collect() == []
    assert tx.fit(docs, spark.createDataFrame([(0, 0)], "doc_id long, toxic int")) is None
    assert {r.score for r in tx.score_texts(new, None).collect()} == {0.0}


def test_held_out_documents(spark, sf001):
    labels = spark.read.parquet(sf001 + "/labels.parquet")
    rows = tx.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    right = [r.predicted == r.toxic for r in rows]
    assert len(right) > 90 and sum(right) / len(right) > 0.93
