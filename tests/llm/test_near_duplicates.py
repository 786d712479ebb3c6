"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re

import numpy as np

from civicscore.llm import near_duplicates as nd
from civicscore.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(texts, size, percent):
    sets = [shingle_set(t, size) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def edited_copies(seed=3):
    """Made-up texts: chains of edits, a crowd around one text, equal sets in other order."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3) + str(rng.randint(0, 99))
    texts = []
    for n in (30, 80, 300):
        words = [word() for _ in range(n)]
        for _ in range(12):  # each edits the one before
            words[rng.randrange(n)] = word()
            texts.append(" ".join(words))
    centre = [word() for _ in range(200)]
    for _ in range(40):  # each edits the centre, so most are near only to it
        words = list(centre)
        for _ in range(5):
            words[rng.randrange(200)] = word()
        texts.append("\n".join(words))
    return [*texts, " ".join(centre), " ".join(centre).upper(), "one two", "ONE  two", "one", "a b a b a b", "b a b a"]


def test_groups_equal_all_pairs(spark):
    texts = ODD_TEXTS + edited_copies()
    for size, percent in ((3, 85), (5, 80)):
        rows = nd.near_duplicate_groups(documents(spark, texts), nd.Similarity(size, percent)).collect()
        assert sorted(map(tuple, rows)) == brute_force(texts, size, percent)


def test_groups_of_given_documents(spark, sf0001):
    docs = spark.read.parquet(sf0001 + "/documents.parquet").orderBy("doc_id").collect()
    rows = nd.document_groups(spark, sf0001).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == brute_force([r.text for r in docs], 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_sketches_estimate_similarity_and_fill():
    row = lambda r, items: (np.uint64(r) << np.uint64(52)) | np.unique(nd.mixed(np.array(items, np.uint64)) & nd._KEY_MASK)
    sets = np.concatenate((row(0, range(1000)), row(1, range(250, 1250)), row(2, [7]), row(3, [7, 8])))
    out = nd.sketch(np.sort(sets), 5, 512)
    assert (out[:4] != nd._EMPTY).all() and (out[4] == nd._EMPTY).all()
    assert abs((out[0] == out[1]).mean() - 0.6) < 0.08
    assert abs((out[2] == out[3]).mean() - 0.5) < 0.08


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f g h"] * 3 + [None, "", "x y z"]).withColumnRenamed("lang", "component_id")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    assert nd.drop_near_duplicates(docs.limit(0)).collect() == []


def test_one_id_with_different_texts_loses_none(spark):
    a, c = "a b c d e f g h", "other words than those of the first text"
    rows = [(1, a), (2, a), (2, c), (3, c), (4, None), (4, ""), (None, a), (5, c), (5, c + " 1"), (6, "its own text"), (6, "its own text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, nd.drop_near_duplicates(docs).collect()), key=str)  # both texts of 5 are near the second of 2
    assert kept == sorted([(1, a), (2, c), (4, None), (4, ""), (None, a), (6, "its own text"), (6, "its own text")], key=str)


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(path, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 61)} | {100: 90, 95: 90}
