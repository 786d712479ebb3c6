"""Repeated passages: removed once they recur, other text untouched."""

import random

from civicscore.llm.line_chunks import documents_without_repeats, remove_repeated_passages
from tests.llm.rows import ODD_TEXTS, documents


def made_up(rng, n_lines, n_words=12):
    return ["".join(f"{rng.choice('bcdfg')}{rng.randint(0, 999)} " for _ in range(n_words)) + "." for _ in range(n_lines)]


def test_passages_go_from_later_documents(spark):
    rng = random.Random(5)
    passage, long_line = made_up(rng, 12), made_up(rng, 1, 60)
    texts = []
    for i in range(30):
        own = made_up(rng, 20)
        at = rng.randint(0, 20)
        texts.append("\n".join(own[:at] + ["a short line", *made_up(rng, 1)] + (passage if i % 2 else long_line) + own[at:]))
    rows = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0] == texts[0] and rows[1] == texts[1]  # the first places stay
    for i in range(2, 30):
        before, after = texts[i].split("\n"), rows[i].split("\n")
        repeated = set(passage + long_line)
        assert [x for x in after if x not in repeated] == [x for x in before if x not in repeated]
        assert not [x for x in after if x in repeated]


def test_passages_of_a_few_lines_go_in_full(spark):
    rng = random.Random(8)
    passages = {n: [made_up(rng, n, 60 // n + 1) for _ in range(10)] for n in (2, 3, 4, 5)}
    passages[6] = [made_up(rng, 1, 55) + made_up(rng, 5, 2) for _ in range(10)]  # one long line, then short ones
    texts, own = [], []
    for some in passages.values():
        for passage in some:
            for _ in range(3):
                above, below = made_up(rng, 8), made_up(rng, 8)
                texts.append("\n".join([*above, *passage, *below]))
                own.append("\n".join(above + below))
    rows = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows == {i: own[i] if i % 3 else texts[i] for i in range(len(texts))}


def test_short_documents_lose_a_shared_passage(spark):
    rng = random.Random(9)
    shared = made_up(rng, 1, 60)
    own = ["\n".join(made_up(rng, n // 5, 5)) for n in (20, 40, 55) for _ in range(5)]
    rows = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, ["\n".join([*shared, x]) for x in own])).collect()}
    assert [rows[i] for i in range(1, len(own))] == own[1:]


def test_a_line_repeated_many_times_keeps_its_first_passage(spark):
    line = "ten words that stand here again and again and again"
    rows = remove_repeated_passages(documents(spark, ["\n".join([line] * 40 + made_up(random.Random(3), 9))])).collect()
    assert rows[0].text.split("\n").count(line) == 5


def test_odd_rows_and_copies_are_left(spark):
    copy = "\n".join(made_up(random.Random(1), 40))
    texts = [*ODD_TEXTS, copy, copy, "x\nx\nx", "x\nx\nx"]
    docs = documents(spark, texts).withColumnRenamed("lang", "chunk").withColumnRenamed("source", "k")
    out = remove_repeated_passages(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(texts))
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_one_id_with_different_texts_keeps_unique_lines(spark):
    rng = random.Random(4)
    shared, own = made_up(rng, 12), ["\n".join(made_up(rng, 30)) for _ in range(3)]
    texts = [(1, "\n".join([*shared, own[0]])), (2, "\n".join([*shared, own[1]])), (2, own[2])]
    got = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted([texts[0], (2, own[1]), (2, own[2])])


def test_a_document_pieced_together_from_others_is_no_copy(spark):
    rng = random.Random(6)
    texts = [made_up(rng, 40) for _ in range(10)]
    pieced = [line for t in texts for line in t[:5]]
    got = remove_repeated_passages(documents(spark, ["\n".join(t) for t in [*texts, pieced, texts[3]]])).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["\n".join(t) for t in [*texts, [], texts[3]]]


def test_given_documents_only_lose_repeated_lines(spark, sf0001):
    before = {r.doc_id: r.text for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()}
    after = {r.doc_id: r.text for r in documents_without_repeats(spark, sf0001).collect()}
    assert before.keys() == after.keys()
    left = {line for t in after.values() for line in t.split("\n")}
    assert all(line in left for t in before.values() for line in t.split("\n"))
    assert sum(map(len, after.values())) < sum(map(len, before.values()))
