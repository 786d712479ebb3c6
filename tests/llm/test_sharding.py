"""Shards: every document once, counts one apart, few moves when a shard is added."""

import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from civicscore.llm import sharding
from tests.llm.rows import ODD_TEXTS, documents


def check(rows, n, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == n
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_all_documents_are_dealt_evenly(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()}
    rows = sharding.document_shards(spark, sf0001).collect()
    check(rows, len(texts), 24)
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}


def test_odd_and_repeated_rows(spark):
    docs = documents(spark, ODD_TEXTS).select("doc_id", "text").union(documents(spark, ["same"] * 3).selectExpr("7L doc_id", "text"))
    docs = docs.union(docs.selectExpr("cast(null as long) doc_id", "text")).withColumnRenamed("text", "slot")
    check(sharding.assign_shards(docs, 5).collect(), docs.count(), 5)
    assert sharding.assign_shards(docs.limit(0), 5).collect() == []


def test_few_documents_move_when_a_shard_is_added(spark):
    ids = spark.range(20000).withColumnRenamed("id", "doc_id")
    of = lambda n: {r.doc_id: r.shard for r in sharding.assign_shards(ids, n).collect()}
    before, after = of(24), of(25)
    moved = Counter(after[i] == 24 for i in before if before[i] != after[i])
    assert moved[True] == 800 and sum(moved.values()) < 0.25 * len(before)


@pytest.mark.parametrize("n, shards", [(3000, 7), (5, 9), (1, 1)])
def test_shards_equal_a_walk_around_the_ring(spark, n, shards):
    """Documents step from point to point, one by one, until a shard has room."""
    docs = spark.range(n).withColumnRenamed("id", "doc_id")
    place = {r.doc_id: r.place for r in docs.select("doc_id", F.xxhash64(F.lit("place"), "doc_id").alias("place")).collect()}
    cell = lambda i: place[i] % sharding.CELLS
    points = sorted((xxhash.xxh64_intdigest(f"{s}/{k}") % sharding.CELLS, s) for s in range(shards) for k in range(sharding.POINTS_PER_SHARD))
    room = [n // shards + (s < n % shards) for s in range(shards)]
    walking = [(i, next((k for k, (c, _) in enumerate(points) if c >= cell(i)), 0)) for i in sorted(place, key=lambda i: (cell(i), place[i], i))]
    expected, filled = {}, Counter()
    while walking:
        still = []
        for i, k in walking:
            shard = points[k][1]
            if filled[shard] < room[shard]:
                expected[i] = (shard, filled[shard])
                filled[shard] += 1
            else:
                while filled[points[k][1]] == room[points[k][1]]:
                    k = (k + 1) % len(points)
                still.append((i, k))
        walking = still
    assert {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, shards).collect()} == expected
