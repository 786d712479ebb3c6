"""Passages that repeat across documents, removed but for their first place.

A passage is a run of whole lines, blank lines aside. Texts are cut into chunks of lines: a chunk
ends where a rolling hash over the last two lines is even, and around every line of
``PASSAGE_WORDS`` words or more. So a passage is cut alike wherever it stands, and its chunks of
several lines are found again, however many words they have.

Only the chunks at a passage's two ends differ, as they take in lines around it. Further runs of
lines complete it: from every line on, the shortest run of ``PASSAGE_WORDS`` words or more, and
likewise the shortest one up to every line. Such a run depends on its own lines alone, so a
repeated passage of ``PASSAGE_WORDS`` words or more goes in full, whatever stands around it.

Runs are counted by hash, and those with a repeated hash are compared byte by byte. All but the
first (by document id and place) are removed. Single short lines stay, however often they occur,
unless they are part of a longer passage.

A document is a copy as a whole if no more than a tenth of its text would be left, and one earlier
document holds most of what goes. It keeps its text and is left to the removal of duplicate
documents, which finds it by that text. A document pieced together from several others is no copy;
if all of it repeats, its text becomes empty.

A null text stays null, and rows with a null document id keep their text. Rows of equal id and text
are one document; rows of equal id and different texts are documents of their own. All steps are
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.llm.joins import with_ids
from civicscore.session import materialize
from civicscore.sources.tables import read_table

PASSAGE_WORDS = 50
#: Two texts that share nine tenths of their words have a similarity of 0.8, that of near duplicates.
COPY_SHARE = 0.9


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    """The lines of a text that hold words: place, text, hash and count of words of each."""

    def line(value: Column, at: Column) -> Column:
        blanks = F.replace(F.replace(value, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
        words = F.size(F.array_remove(F.split(blanks, " "), ""))
        return F.struct(at.alias("at"), value.alias("text"), F.xxhash64(value).alias("h"), words.alias("words"))

    return F.filter(F.transform(F.split(text, "\n", -1), line), lambda x: x["words"] > 0)


def _reach(lines: Column) -> Column:
    """How many of the first lines hold ``PASSAGE_WORDS`` words; null if all of them hold fewer."""
    add = lambda sum_, x: F.when(sum_["words"] >= PASSAGE_WORDS, sum_).otherwise(
        F.struct((sum_["n"] + 1).alias("n"), (sum_["words"] + x["words"]).alias("words"))
    )
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
    return F.aggregate(lines, none, add, lambda sum_: F.when(sum_["words"] >= PASSAGE_WORDS, sum_["n"]))


def _words(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda n, x: n + x["words"])


def _runs(lines: Column) -> Column:
    """The runs of lines to compare, each once: index of the first line and count of lines."""
    run = lambda first, n: F.struct(first.cast("int").alias("i"), n.cast("int").alias("n"))

    def onward(_: Column, i: Column) -> Column:
        # Every line has a word, so PASSAGE_WORDS lines suffice; mostly a few do.
        n = F.coalesce(_reach(F.slice(lines, i + 1, 6)), _reach(F.slice(lines, i + 1, PASSAGE_WORDS)))
        return F.when(n.isNotNull(), run(i, n))

    def back(_: Column, i: Column) -> Column:
        upto = lambda most: F.reverse(F.slice(lines, F.greatest(i + 2 - most, F.lit(1)), F.least(i + 1, F.lit(most))))
        n = F.coalesce(_reach(upto(6)), _reach(upto(PASSAGE_WORDS)))
        # A run that needs its last line is also the shortest one from its first line on.
        return _bound(n, lambda n: F.when(_words(F.slice(lines, i + 2 - n, n - 1)) >= PASSAGE_WORDS, run(i + 1 - n, n)))

    def end(this: Column, i: Column) -> Column:
        after, rolled = F.get(lines, i + 1), F.xxhash64(F.get(lines, i - 1)["h"], this["h"])
        is_long = (this["words"] >= PASSAGE_WORDS) | (after["words"] >= PASSAGE_WORDS)
        return F.when(after.isNull() | is_long | (rolled % 2 == 0), i + 1)

    def chunks(ends: Column) -> Column:
        def chunk(last: Column, k: Column) -> Column:
            first = F.when(k == 0, 0).otherwise(F.get(ends, k - 1))
            words = lambda without: _words(F.slice(lines, first + 1, last - first)) - without
            # Shortest runs come below.
            longer = words(F.greatest(F.get(lines, first)["words"], F.get(lines, last - 1)["words"])) >= PASSAGE_WORDS
            return F.when((last - first > 1) & ((words(0) < PASSAGE_WORDS) | longer), run(first, last - first))

        return F.transform(ends, chunk)

    ends = F.filter(F.transform(lines, end), lambda e: e.isNotNull())
    every = F.concat(_bound(ends, chunks), F.transform(lines, onward), F.transform(lines, back))
    return F.filter(every, lambda r: r.isNotNull())


def _with_doc(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``_doc``, which tells documents apart even if ids repeat."""
    return docs.withColumn("_doc", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash"))))


def _passages(docs: DataFrame) -> DataFrame:
    """The runs of lines to compare: ``_doc``, places of the ``first`` and ``last`` line, ``hash``, ``passage``."""

    def passages(lines: Column) -> Column:
        def passage(run: Column) -> Column:
            text = F.array_join(F.transform(F.slice(lines, run["i"] + 1, run["n"]), lambda x: x["text"]), "\n")
            first, last = F.get(lines, run["i"])["at"], F.get(lines, run["i"] + run["n"] - 1)["at"]
            return F.struct(first.alias("first"), last.alias("last"), text.alias("passage"))

        return F.transform(_runs(lines), passage)

    each = docs.where("_doc is not null and text is not null").select("_doc", F.inline(_bound(_lines(F.col("text")), passages)))
    return each.select("_doc", "first", "last", F.xxhash64("passage").alias("hash"), "passage")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where a passage repeats an earlier one: ``_doc``, the places of its ``first`` and ``last`` line, and the ``source``."""
    docs = _with_doc(docs)
    hashes = materialize(_passages(docs).select("_doc", "hash"))
    repeated = materialize(hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    # Only documents that hold a repeated hash are read for the passages themselves.
    holders = materialize(with_ids(hashes, repeated, "left_semi", "hash").select("_doc").distinct())
    found = materialize(with_ids(_passages(with_ids(docs, holders, "left_semi", "_doc")), repeated, "left_semi", "hash"))
    origin = F.min(F.struct("_doc", "first", "last")).alias("origin")
    origins = found.groupBy("hash", "passage").agg(origin, F.count("*").alias("n")).where("n > 1")
    # A run that overlaps its own first place, as in a line repeated many times, is part of that place.
    apart = (F.col("_doc") != F.col("origin._doc")) | (F.col("first") > F.col("origin.last"))
    return found.join(origins, ["hash", "passage"]).where(apart).select("_doc", "first", "last", F.col("origin._doc").alias("source"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with repeated passages taken out of the texts."""
    lines = repeated_passages(docs).select("_doc", "source", F.explode(F.sequence("first", "last")).alias("at"))
    by_source = lines.groupBy("_doc", "source").agg(F.collect_set("at").alias("lines"))
    every = F.sort_array(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("_removed")
    removed = materialize(by_source.groupBy("_doc").agg(every, F.max(F.size("lines")).alias("_from_one")))
    n_values = removed.agg(F.sum(F.size("_removed") + 4)).first()[0] or 0
    both = with_ids(_with_doc(docs), removed, "left", "_doc", n_values)

    def rest(lines: Column) -> Column:
        # What stands before each removed line and after the last one.
        before = lambda at, k: F.slice(lines, F.coalesce(F.get("_removed", k - 1), F.lit(-1)) + 2, at - F.coalesce(F.get("_removed", k - 1), F.lit(-1)) - 1)
        return F.array_join(F.flatten(F.transform(F.concat("_removed", F.array(F.size(lines))), before)), "\n")

    little_left = lambda kept: F.length(F.btrim(kept, F.lit(" \t\r\n"))) <= (1 - COPY_SHARE) * F.length("text")
    is_copy = lambda kept: little_left(kept) & (2 * F.col("_from_one") > F.size("_removed"))
    kept = _bound(_bound(F.split("text", "\n", -1), rest), lambda kept: F.when(is_copy(kept), F.col("text")).otherwise(kept))
    cleaned = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)
    return both.select(*[cleaned.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The texts of all documents without passages that an earlier document holds."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
