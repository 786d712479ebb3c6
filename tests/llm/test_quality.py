"""The quality ledger against a plain Python count of the same measures."""

import re
from collections import Counter

import pytest

from civicscore.llm import quality
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = " ".join(f"plain{i} words" for i in range(40))


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def texts():
    made = ["a b c a b c", "x y\nx y\n x y\nz", "same line\n" * 30, "la " * 200, "# $ % & | < > * word", GOOD, GOOD, "\n".join([GOOD] * 3), ("long word " * 5 + "\n") * 9000]
    return ODD_TEXTS + made


def test_measures_equal_a_plain_count(spark, texts):
    got = {r.doc_id: tuple(r[m] for m in quality.MEASURES) for r in quality.rule_ledger(documents(spark, texts)).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_measures_of_given_documents(spark, sf0001):
    docs = spark.read.parquet(sf0001 + "/documents.parquet").select("doc_id", "text")
    want = {r.doc_id: measures(r.text) for r in docs.collect()}
    rows = quality.document_quality(spark, sf0001).collect()
    assert {r.doc_id: tuple(r[m] for m in quality.MEASURES) for r in rows} == want
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_most_labelled_good_documents_stay_and_junk_goes(spark, sf001):
    labels = spark.read.parquet(sf001 + "/labels.parquet")
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("not base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(junk) / len(junk) < 0.5


def test_stage_keeps_columns_and_good_rows(spark, texts):
    docs = documents(spark, texts).withColumnRenamed("source", "n_words")  # a name the ledger uses too
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns[:3] + ["n_words", "n_chars"]
    rows = kept.collect()
    assert sorted(r.text for r in rows) == [GOOD, GOOD]
    assert quality.keep_good_documents(docs.limit(0)).collect() == []


def test_ablation_counts_what_only_one_rule_rejects(spark, texts):
    ledger = quality.rule_ledger(documents(spark, texts))
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablation(ledger, "base-1").collect()}
    short = [m[0] < 50 for m in map(measures, texts)]
    repeated = [2 * m[5] > m[0] for m in map(measures, texts)]
    assert got["too_short"] == (sum(short), sum(s and not r for s, r in zip(short, repeated)))
    assert got["repeated_words"] == (sum(repeated), sum(r and not s for s, r in zip(short, repeated)))
