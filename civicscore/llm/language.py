"""Languages of web pages by Bayesian fusion of what speaks for them.

The posterior of each language is the product of

* the likelihood of the page's text under byte trigrams counted in labelled documents,
* the likelihood of the language that the markup declares, given the true one, and
* a prior for the page's host, smoothed toward that of its domain, which is smoothed toward
  that of its address suffix, and this toward all pages.

Declarations and priors are estimated from all pages in grouped sums of the text's posteriors;
a page's own share is taken out of its prior. Trigrams overlap, so their log likelihood counts
by a third, and by less for long texts, so that no text outweighs all other evidence.

Pages without text, markup or address are judged by the evidence that is left, in the end by
the prior of all pages. Repeated rows are judged one by one. Without labelled documents there
are no languages to tell, and ``lang`` is null.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicscore.llm.words import Block, add_columns, blocks
from civicscore.session import materialize
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 14
#: Trigrams from which a text's evidence grows no further.
ENOUGH = 300
#: Pages that a level's prior weighs as much as.
SMOOTHING = 5.0
LEVELS = ("suffix", "domain", "host")


def _trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram, A-Z read as a-z, and the row it lies in."""
    data = block.data.astype(np.uint32)
    data[(data >= 65) & (data <= 90)] += 32
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    whole = row[:-2] == row[2:]
    return (key >> np.uint32(18)).astype(np.int64)[whole], row[:-2][whole]


def trigram_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of labelled ``docs`` (``text``, ``lang``), and log likelihoods by bucket and language."""

    def count(batches):
        for batch in batches:
            langs, lang = np.unique(np.array(batch.column(1).to_pylist(), str), return_inverse=True)
            counts = np.zeros((len(langs), BUCKETS), np.int64)
            for block in blocks(batch.column(0)):
                bucket, row = _trigrams(block)
                counts += np.bincount(lang[block.first + row] * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
            lang, bucket = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(langs[lang].tolist(), pa.string()), pa.array(bucket), pa.array(counts[lang, bucket])], names=["lang", "bucket", "n"])

    labelled = docs.where("lang is not null and text is not null").select("text", "lang")
    rows = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((BUCKETS, len(langs)), 0.5)
    counts[rows["bucket"].to_numpy(), np.searchsorted(langs, rows["lang"].to_pylist()) if langs else []] += rows["n"].to_numpy()
    return langs, np.log(counts / counts.sum(axis=0))


def visible_text(html: Column) -> Column:
    """The text of the main part of a page, without tags, scripts, styles, comments and navigation."""
    main = F.regexp_extract(html, r"(?is)<(article|main)\b[^>]*>(.*)</\1>", 2)
    text = F.when(F.length(main) > 0, main).otherwise(html)
    return F.regexp_replace(text, r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")


def _evidence(pages: DataFrame, likelihood: np.ndarray) -> DataFrame:
    """``page_id``, the parts of the address, the declared language and the text's posterior."""

    def measure(block: Block) -> list[np.ndarray]:
        bucket, row = _trigrams(block)
        rows = len(block.offsets) - 1
        n = np.bincount(row, minlength=rows)
        fits = np.stack([np.bincount(row, likelihood[bucket, k], rows) for k in range(likelihood.shape[1])], axis=1)
        fits *= (np.minimum(n, ENOUGH) / np.maximum(n, 1) / 3)[:, None]
        fits = np.exp(fits - fits.max(axis=1, keepdims=True))
        return [fits / fits.sum(axis=1, keepdims=True)]

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    parts = pages.select(
        F.col("page_id"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.)?[^.]+$", 0).alias("domain"),
        F.regexp_extract(host, r"[^.]+$", 0).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        visible_text(F.col("html")).alias("text"),
    )
    return add_columns(parts, "text", [T.StructField("by_text", T.ArrayType(T.DoubleType()))], measure).drop("text")


def _fused(columns: list[Column]) -> Column:
    total = sum(columns[1:], columns[0])
    return F.array(*[c / total for c in columns])


def page_languages_of(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``declared``, ``text_lang``, ``lang`` and its ``probability``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``docs`` are labelled texts.
    """
    langs, likelihood = trigram_model(docs)
    if not langs:
        return pages.selectExpr("page_id", *[f"cast(null as string) {c}" for c in ("host", "declared", "text_lang", "lang")], "cast(null as double) probability")
    each = range(len(langs))
    names = F.array(*map(F.lit, langs))
    pages = materialize(_evidence(pages, likelihood))
    sums = lambda what: [F.sum(F.get(what, F.lit(k))).alias(f"n{k}") for k in each]

    # How often each language is declared where the text speaks for another: bounded by the distinct pairs.
    declared = pages.where("declared != ''").groupBy("declared").agg(*sums("by_text"))
    all_declared = declared.agg(*[F.sum(f"n{k}").alias(f"all{k}") for k in each])
    given = F.array(*[(F.col(f"n{k}") + 0.1) / (F.col(f"all{k}") + 1) for k in each])
    declared = declared.crossJoin(F.broadcast(all_declared)).select("declared", given.alias("by_markup"))  # all_declared is one row
    pages = pages.join(declared, "declared", "left")
    with_markup = [F.get("by_text", F.lit(k)) * F.coalesce(F.get("by_markup", F.lit(k)), F.lit(1.0)) for k in each]
    pages = materialize(pages.withColumn("own", _fused(with_markup)))

    # Sums by host carry those by domain and suffix, so pages are grouped once and joined once.
    hosts = pages.groupBy(*LEVELS).agg(*sums("own"))
    everything = hosts.agg(*[F.sum(f"n{k}").alias(f"all{k}") for k in each])
    hosts = hosts.withColumn("host_n", F.array(*[f"n{k}" for k in each]))
    for level in LEVELS[:2]:
        above = hosts.groupBy(level).agg(F.array(*[F.sum(f"n{k}") for k in each]).alias(f"{level}_n"))
        hosts = hosts.join(above, level)
    hosts = hosts.crossJoin(F.broadcast(everything))  # one row
    hosts = hosts.select("host", *[f"{level}_n" for level in LEVELS], F.array(*[f"all{k}" for k in each]).alias("all_n"))
    pages = pages.join(hosts, "host")

    own = [F.get("own", F.lit(k)) for k in each]
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    prior = [(F.get("all_n", F.lit(k)) - own[k] + 0.1) / (total("all_n") - 1 + 0.1 * len(langs)) for k in each]
    for level in LEVELS:
        n = f"{level}_n"
        prior = [(F.greatest(F.get(n, F.lit(k)) - own[k], F.lit(0.0)) + SMOOTHING * prior[k]) / (total(n) - 1 + SMOOTHING) for k in each]
        pages = pages.withColumn(f"{level}_prior", F.array(*prior))
        prior = [F.get(f"{level}_prior", F.lit(k)) for k in each]
    pages = pages.withColumn("posterior", _fused([own[k] * prior[k] for k in each]))
    best = lambda values: F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    return pages.select("page_id", "host", "declared", best(F.col("by_text")).alias("text_lang"), best(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page."""
    return page_languages_of(read_table(spark, source_dir, "pages"), read_table(spark, source_dir, "documents"))
