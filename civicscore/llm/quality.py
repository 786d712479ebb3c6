"""Quality rules as a ledger: every rule is evaluated once and its outcome kept as a bit.

:func:`rule_ledger` measures each text and sets bit *k* of ``failed_rules`` where rule *k*
of :data:`RULES` fails. Which rules reject a document is a policy, a named and versioned set
of rules that is applied to the bits alone: changing a policy, or asking what a rule adds to
it (:func:`ablation`), never reads the texts again.

A word is a run of characters other than white space. A null text has no words. Rows are
judged each by itself, so repeated rows get equal results; an empty table gives an empty one.
"""

from __future__ import annotations

import sys
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicscore.llm.words import WHITE_SPACE, Block, add_columns, hashes, lines, mixed, shingles, spans
from civicscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


class Rule(NamedTuple):
    """``fails`` is a condition on the columns of :data:`MEASURES`, in SQL."""

    name: str
    fails: str


#: A rule's place is its bit: append new rules, never reorder.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "5 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 3 * n_words or word_chars > 10 * n_words"),
)

#: Policies by name and version; the rules of each reject a document.
POLICIES = {
    "base-1": ("too_short", "repeated_words"),
    "web-1": ("too_short", "repeated_words", "symbols", "repeated_lines", "word_length"),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = {r.name: 1 << k for k, r in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def _measure(block: Block) -> list[np.ndarray]:
    words = spans(block)
    in_word = ~WHITE_SPACE[block.data]
    all_lines = lines(block)
    with_word = np.searchsorted(words.start, all_lines.end) > np.searchsorted(words.start, all_lines.start)
    line_row = all_lines.row[with_word]
    line_keys = hashes(block, all_lines)[with_word] + mixed(line_row.astype(np.uint64))
    rows = len(block.offsets) - 1
    _, first = np.unique(line_keys, return_index=True)
    n_lines = np.bincount(line_row, minlength=rows)

    keys, place = shingles(hashes(block, words), words.bounds, 3)
    keys = keys + mixed(words.row[place].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = place[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(keys) else place
    repeated = np.zeros(len(words.start) + 1, bool)
    for k in range(3):
        repeated[twice + k] = True
    n_repeated = np.diff(np.concatenate(([0], np.cumsum(repeated)))[words.bounds])
    return [
        words.counts,
        block.per_row(in_word & ((block.data & 0xC0) != 0x80)),
        block.per_row(SYMBOLS[block.data]),
        n_lines,
        n_lines - np.bincount(line_row[first], minlength=rows),
        n_repeated,
    ]


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of :data:`MEASURES` and ``failed_rules``, a bit for each rule.

    Measures: words, characters in words, symbols, lines that hold a word, such lines equal
    to an earlier one, and words in three-word windows that occur twice or more.
    """
    measured = add_columns(docs, text_col, [T.StructField(c, T.LongType()) for c in MEASURES], _measure)
    bits = [F.when(F.expr(rule.fails), 1 << k).otherwise(0).cast("long") for k, rule in enumerate(RULES)]
    return measured.withColumn("failed_rules", reduce(Column.bitwiseOR, bits))


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """True where none of the policy's rules failed."""
    return F.col(failed_rules).bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents it fails, and those that only it rejects.

    The ledger is first counted by its bits (at most ``2 ** len(RULES)`` rows), so the cost
    doesn't depend on how many rules or policies are compared.
    """
    counts = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    rules = F.array(
        *[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, r in enumerate(RULES) if r.name in POLICIES[policy]]
    )
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask(policy)))
    each = counts.select("n", failed.alias("failed"), F.explode(rules).alias("r")).select("n", "failed", "r.*")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return each.groupBy("rule").agg(
        total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(F.col("failed") == F.col("bit")).alias("n_failed_alone"),
    )


def keep_good_documents(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The rows that a policy accepts, with their columns as they were."""
    return rule_ledger(docs).where(passes(policy)).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule ledger of all documents, with the verdict of the policy for web text."""
    ledger = rule_ledger(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", *MEASURES, "failed_rules", (~passes("base-1")).alias("base_failed"), passes("web-1").alias("kept"))
