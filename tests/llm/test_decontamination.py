"""Greedy string tiling against a direct search, and planted benchmark items."""

import random
import time

import numpy as np

from civicscore.llm.decontamination import contaminated_documents, drop_contaminated, find_contamination, tile
from tests.llm.rows import ODD_TEXTS, documents


def plain_tiles(item, text, least):
    """The longest common free run by trying all places, first in the item and then in the text."""
    free_i, free_t, lengths = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_i[i + n] and free_t[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return lengths
        lengths.append(n)
        free_i[i : i + n] = free_t[j : j + n] = [False] * n


def test_tiles_equal_a_direct_search():
    rng = random.Random(2)
    for _ in range(60):
        item = [rng.randint(0, 3) for _ in range(rng.randint(3, 25))]
        text = [rng.randint(0, 3) for _ in range(10)] + item[8:] + item[:8] + [rng.randint(0, 3) for _ in range(10)]
        a, b = np.array(item, np.uint64) + np.uint64(99), np.array(text, np.uint64) + np.uint64(99)
        assert [t[2] for t in tile(a, b, 3)] == plain_tiles(item, text, 3)


def test_reordered_items_are_found_and_others_not(spark):
    items = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(3)]
    words = items[1].split()
    reordered = "intro " + " ".join(words[20:]).upper() + ", then\n" + " ".join(words[:20]) + " end"
    texts = [*ODD_TEXTS, items[0], reordered, " ".join(words[:12]) + " other words", "filler " * 50, items[2] + " " + items[0]]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "too short"), (0, items[0])], "item_id long, text string")
    docs = documents(spark, texts)
    n = len(ODD_TEXTS)
    found = sorted((r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in find_contamination(docs, benchmark).collect())
    assert found == [(n, 0, 1, 1.0)] * 2 + [(n + 1, 1, 2, 1.0)] + [(n + 4, 0, 1, 1.0)] * 2 + [(n + 4, 2, 1, 1.0)]
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(n), n + 2, n + 3]
    assert find_contamination(docs.limit(0), benchmark).collect() == find_contamination(docs, benchmark.limit(0)).collect() == []


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(200))
    items = [(0, chinese), (1, "Three word item"), (2, "two words"), (3, "ภาษาไทยไม่มีช่องว่าง")]
    texts = [chinese[50:], "Before " + chinese + "。After", "a three-word item", "three word", "item three word two words", "x ภาษาไทยไม่มีช่องว่าง y", chinese[::-1]]
    found = find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 0), (2, 1), (5, 3)]


def test_tiling_a_very_long_text_takes_little_time():
    rng = np.random.default_rng(3)
    item = rng.integers(0, 2**60, 2000, dtype=np.uint64)
    text = rng.integers(0, 2**60, 500_000, dtype=np.uint64)
    text[1000:1900], text[400_000:401_000] = item[1100:], item[:1000]
    start = time.process_time()
    assert sorted(tile(item, text, 5)) == [(0, 400_000, 1000), (1100, 1000, 900)]
    assert time.process_time() - start < 5


def test_given_documents_that_quote_an_item(spark, sf0001):
    items = {r.item_id: r.text for r in spark.read.parquet(sf0001 + "/benchmark.parquet").collect()}
    docs = {r.doc_id: r.text for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()}
    quotes = {(i, k) for i, t in docs.items() for k, item in items.items() if item in t}
    assert quotes and quotes <= {(r.doc_id, r.item_id) for r in contaminated_documents(spark, sf0001).collect()}
