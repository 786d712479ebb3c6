"""Groups of near-duplicate documents by similarity sketches.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches
a threshold; a group is what links connect. Steps:

1. Each set is sketched in rounds. A round throws every shingle into a hashed bin, and a bin
   keeps the smallest shingle of the earliest round that reached it. After as many rounds as
   there are bins, each further round puts all shingles into one given bin, so every bin
   fills, however small the set. Two sketches agree in a share of bins that concentrates
   around the similarity of the sets.
2. Documents with equal sets make one class, which goes on as a single document.
3. Bands of the sketches are hashed into buckets. The number of bands follows from the
   threshold and the accepted chance to miss a pair that just reaches it.
4. In each bucket, members are compared with the member that shares most buckets with
   others. A group of copies thus costs one comparison a copy, not one a pair.
5. Where that leaves several components in a bucket, members of different ones are compared
   with each other. Each is described by the shingles in which it differs from the member of
   step 4. These lists are short, and two of them tell exactly how far their sets differ. A
   parity bit for each of ``PARITY_BITS`` hashes of shingles comes first: two sets differ in at
   least as many shingles as in parities, so most pairs are settled by that.

Upper and lower case of A-Z are the same, words are runs of characters other than white
space, and a text with fewer words than a shingle is one shingle. Null, empty and blank
texts have no shingle and are linked with nothing. Rows of equal id and text are one document.
Rows of equal id and different texts are compared like any others, and rows with a null id are
left alone.
"""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicscore.llm.components import connected_components
from civicscore.llm.joins import with_ids
from civicscore.llm.words import Block, add_columns, blocks, hashes, mixed, release_memory, shingles, spans
from civicscore.session import materialize
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_SHIFT = np.uint64(52)  # a block has at most 2**12 rows
_KEY_MASK = np.uint64((1 << 52) - 1)
_EMPTY = np.uint64(2**64 - 1)

#: Parities kept for a set, a multiple of 64.
PARITY_BITS = 1024

#: Parts into which the comparisons of a bucket are split.
BUCKET_PARTS = 8


class Similarity(NamedTuple):
    """What counts as near: ``100 * shared >= percent * all`` shingles of ``words`` words."""

    words: int = 5
    percent: int = 80
    band_rows: int = 6
    #: Chance that a pair exactly at the threshold meets in no bucket.
    miss: float = 1e-5

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-((self.percent / 100) ** self.band_rows)))


def shingle_sets(block: Block, size: int) -> np.ndarray:
    """The distinct shingles of all rows in order; the upper 12 bits of each hold its row."""
    words = spans(block)
    word_hashes = hashes(block, words, fold_case=True)
    keys, place = shingles(word_hashes, words.bounds, size)
    rows = words.row
    few = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = np.zeros(len(few), np.uint64)
    for k in range(size - 1):
        more = words.counts[few] > k
        whole[more] = mixed(whole[more] + word_hashes[words.bounds[:-1][few[more]] + k])
    row = np.concatenate((rows[place], few)).astype(np.uint64)
    return np.unique((row << _ROW_SHIFT) | (np.concatenate((keys, whole)) & _KEY_MASK))


def sketch(sets: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """A row of ``bins`` numbers for each set; all of them filled unless the set is empty."""
    out = np.full((rows, bins), _EMPTY)
    row, item = (sets >> _ROW_SHIFT).astype(np.int64), sets & _KEY_MASK
    open_rows = np.unique(row)
    for i in range(2 * bins):
        if not len(row):
            break
        thrown = mixed(item + np.uint64((i + 1) * 0xD1B54A32D192ED03 % 2**64))
        place = ((thrown >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32) if i < bins else np.uint64(i - bins)
        value = np.uint64(i << 32) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(out.reshape(-1), row * bins + place.astype(np.int64), value)
        still = (out[open_rows] == _EMPTY).any(axis=1)
        if not still.all():
            open_rows = open_rows[still]
            left = np.isin(row, open_rows)
            row, item = row[left], item[left]
    return out


def _signature(near: Similarity):
    """Per document: size of its set, 128 bits that identify the set, and its bucket in each band."""

    def measure(block: Block) -> list[np.ndarray]:
        rows = len(block.offsets) - 1
        sets = shingle_sets(block, near.words)
        bounds = np.searchsorted(sets, np.arange(rows, dtype=np.uint64) << _ROW_SHIFT)
        bounds = np.append(bounds, len(sets))
        item = sets & _KEY_MASK
        total = lambda x: np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)))[bounds])
        bins = sketch(sets, rows, near.bands * near.band_rows).reshape(rows, near.bands, near.band_rows)
        bucket = np.arange(near.bands, dtype=np.uint64)[None, :].repeat(rows, axis=0)
        for k in range(near.band_rows):
            bucket = mixed(bucket + bins[:, :, k])
        set_a, set_b = total(mixed(item)), total(mixed(item ^ np.uint64(0xA0761D6478BD642F)))
        return [np.diff(bounds), set_a.view(np.int64), set_b.view(np.int64), bucket.view(np.int64)]

    return measure


def _shingle_lists(texts: DataFrame, near: Similarity) -> DataFrame:
    """The ``id`` of each text, its shingles and their parities, 64 to a number."""

    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows = len(block.offsets) - 1
                sets = shingle_sets(block, near.words)
                bounds = np.searchsorted(sets, np.arange(rows, dtype=np.uint64) << _ROW_SHIFT)
                items = sets & _KEY_MASK
                lists = pa.ListArray.from_arrays(pa.array(np.append(bounds, len(sets)).astype(np.int32)), pa.array(items.view(np.int64)))
                place = (sets >> _ROW_SHIFT) * np.uint64(PARITY_BITS) + items % np.uint64(PARITY_BITS)
                odd = np.bincount(place.astype(np.int64), minlength=rows * PARITY_BITS) % 2 == 1
                parities = np.packbits(odd).view(np.int64)
                starts = np.arange(0, len(parities) + 1, PARITY_BITS // 64, dtype=np.int32)
                columns = [batch.column(0).slice(block.first, rows), lists, pa.ListArray.from_arrays(pa.array(starts), pa.array(parities))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "shingles", "parities"])
        release_memory()

    return texts.select("id", "text").mapInArrow(run, "id long, shingles array<long>, parities array<long>")


def _compared(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the shingles that only one of the two whole sets has."""
    of = lambda side: lists.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}"))
    only = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", only.alias("differing"))


def _links(members: DataFrame, lists: DataFrame, near: Similarity) -> DataFrame:
    """Links (a, b) that connect all members (``bucket``, ``id``, ``n_shingles``) that are near."""
    # At most (1 - s) / (1 + s) of the shingles of two sets of similarity s are in one of them only.
    is_near = lambda differing, both: f"{100 + near.percent} * ({differing}) <= {100 - near.percent} * ({both})"

    ties = members.groupBy("bucket").agg(F.count("*").alias("in_bucket")).join(members, "bucket").groupBy("id").agg(F.sum("in_bucket").alias("ties"))
    centre = F.max(F.struct("ties", -F.col("id"), "n_shingles")).alias("centre")
    centres = members.join(ties, "id").groupBy("bucket").agg(centre)
    centres = materialize(centres.select("bucket", (-F.col("centre.col2")).alias("a"), F.col("centre.n_shingles").alias("n_a")))
    pairs = members.join(centres, "bucket").where("a != id").select("a", F.col("id").alias("b"), "n_a", "n_shingles").distinct()
    compared = materialize(_compared(pairs, lists).join(pairs, ["a", "b"]))
    links = materialize(compared.where(is_near("size(differing)", "n_a + n_shingles")).select("a", "b"))

    # What is left: buckets whose members still lie in several components.
    groups = connected_components(links)
    named = members.join(groups, "id", "left").select("bucket", "id", "n_shingles", F.coalesce("component_id", "id").alias("component"))
    sizes = named.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    main = main.where("parts > 1").select("bucket", F.col("main.component").alias("main"))
    split = named.join(main.join(centres.select("bucket", "a"), "bucket"), "bucket")
    split = split.join(compared.select("a", F.col("b").alias("id"), "differing"), ["a", "id"], "left").join(lists.select("id", "parities"), "id")
    none = F.array().cast("array<long>")  # the centre doesn't differ from itself
    split = materialize(split.select("bucket", "id", "n_shingles", "component", "main", F.coalesce("differing", none).alias("differing"), "parities"))

    of_a = [F.col(c).alias(f"{c}_a") for c in ("id", "n_shingles", "component", "differing", "parities")]
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BUCKET_PARTS - 1).cast("long"))).alias("part")
    others = split.where("component != main").select("bucket", every_part, *of_a)
    # Short tables with much to compare: a fixed number of partitions keeps them from being merged by size.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = lambda df: df.repartition(tasks, "bucket", "part")
    both = "n_shingles + n_shingles_a"
    parities = " + ".join(f"bit_count(parities[{i}] ^ parities_a[{i}])" for i in range(PARITY_BITS // 64))
    across = (
        spread(others)
        .join(spread(split.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(BUCKET_PARTS)))), ["bucket", "part"])
        .where("component != component_a and (component = main or component < component_a)")
        .where(is_near(parities, both))
        .where(is_near("size(differing) + size(differing_a) - 2 * size(array_intersect(differing, differing_a))", both))
    )
    return links.union(across.select(F.col("id_a").alias("a"), F.col("id").alias("b")))


def _grouped(docs: DataFrame, near: Similarity) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``n_shingles`` of each document, and the ``first`` document of its group."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("doc_id is not null")
    fields = [T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")]
    fields.append(T.StructField("buckets", T.ArrayType(T.LongType())))
    sketched = materialize(add_columns(docs, "text", fields, _signature(near)).drop("text"))
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sketched.where("n_shingles > 0").groupBy(*same_set).agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    classes = materialize(classes.withColumn("id", F.monotonically_increasing_id()))

    one = classes.select("id", "first.doc_id", "first.text_hash")
    members = sketched.join(one, ["doc_id", "text_hash"]).select("id", "n_shingles", F.explode("buckets").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("in_bucket")).where("in_bucket > 1").select("bucket")
    members = materialize(members.join(shared, "bucket"))
    compared = materialize(one.join(members.select("id").distinct(), "id"))
    texts = with_ids(docs, compared, "inner", ["doc_id", "text_hash"])
    lists = materialize(_shingle_lists(texts, near).dropDuplicates(["id"]))

    groups = connected_components(_links(members, lists, near))
    linked = materialize(classes.join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id")))
    first = linked.groupBy("component_id").agg(F.min("first").alias("first"))
    named = linked.drop("first", "id").join(first, "component_id").drop("component_id")
    return sketched.select("doc_id", "text_hash", *same_set).distinct().join(named, same_set, "left").select("doc_id", "text_hash", "n_shingles", "first")


def near_duplicate_groups(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document id of the group.

    ``docs`` needs the columns ``doc_id`` (long) and ``text``.
    """
    return _grouped(docs, near).select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    dropped = _grouped(docs, near).where("first != struct(doc_id, text_hash)").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    keyed = docs.withColumns({"_id": F.col("doc_id"), "_hash": F.xxhash64("text")})
    return with_ids(keyed, materialize(dropped), "left_anti", ["_id", "_hash"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity from 0.85."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), Similarity(words=3, percent=85))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
