"""Checks of a delivery before it is scored: what changed since the last one, and how firm the weights are."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicscore.functions.dates import parse_text_date
from civicscore.functions.votes import is_missing
from civicscore.sources.voter_file import _q
from civicscore.spec import VoterSpec

#: Draws of the bootstrap; the ends of an interval then vary by about a tenth of a standard error.
DRAWS = 1000


def compare_deliveries(last: DataFrame, new: DataFrame, spec: VoterSpec) -> DataFrame:
    """Voters that ``new`` adds, drops or changes against ``last``: id, ``change`` and ``changed_columns``.

    All columns of ``new`` are compared. A column has changed if the set of its values over the voter's
    rows has, so repeated rows and their order don't matter. Missing values are equal whether null or
    written as text, and dates are equal if they name the same day.
    """
    compared = [c for c in new.columns if c != spec.id_col]

    def value(name: str) -> Column:
        text = F.col(_q(name)).cast("string")
        plain = F.concat(F.lit("="), text)
        if name in (spec.dob_col, spec.reg_col):
            plain = F.coalesce(parse_text_date(text, spec.date_format, spec.date_shape).cast("string"), plain)
        return F.when(is_missing(text, spec.missing_text), F.lit("")).otherwise(plain).alias(name)

    # Most voters are the same in both deliveries: equal rows meet first, and only other voters are looked at by column.
    side = lambda df, is_new: df.select(_q(spec.id_col), *map(value, compared), F.lit(is_new).alias("__new"))
    rows = side(last, False).union(side(new, True)).groupBy(_q(spec.id_col), *map(_q, compared))
    rows = rows.agg(F.bool_or(~F.col("__new")).alias("__in_last"), F.bool_or("__new").alias("__in_new"))
    of = lambda name, flag: F.array_sort(F.collect_set(F.when(F.col(flag), F.col(_q(name)))))
    differs = [F.when(of(c, "__in_last") != of(c, "__in_new"), F.lit(c)) for c in compared]
    voters = rows.groupBy(_q(spec.id_col)).agg(
        F.bool_or("__in_last").alias("__in_last"), F.bool_or("__in_new").alias("__in_new"), F.array_compact(F.array(*differs)).alias("changed_columns")
    )
    change = F.when(~F.col("__in_last"), "added").when(~F.col("__in_new"), "removed").when(F.size("changed_columns") > 0, "changed")
    voters = voters.withColumn("change", change).where("change is not null")
    return voters.select(_q(spec.id_col), "change", F.when(F.col("change") == "changed", F.col("changed_columns")).alias("changed_columns"))


def _poisson(uniform: Column) -> Column:
    """A Poisson number of mean 1 from a uniform one; above 8 has a chance of one in a million."""
    below = [sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(8)]
    return sum(((uniform >= p).cast("int") for p in below), F.lit(0))


def election_weight_intervals(cleaned: DataFrame, spec: VoterSpec, precinct_col: str = "precinct", draws: int = DRAWS) -> DataFrame:
    """Each election's weight with the middle 95% of the weights that redrawn precincts give.

    Voters of a precinct resemble each other, so whole precincts are drawn. Each draw counts a precinct
    as often as a Poisson number from a hash of its name says: all draws are made in one pass over the
    counts of precincts, and the same rows in any order give the same interval.
    """
    n, v = ([f"__{x}{i}" for i in range(len(spec.elections))] for x in "nv")
    counts = [F.count(_q(e.cleaned)).alias(a) for e, a in zip(spec.elections, n)] + [F.sum(_q(e.cleaned)).alias(a) for e, a in zip(spec.elections, v)]
    precincts = cleaned.groupBy(_q(precinct_col)).agg(*counts).withColumnRenamed(precinct_col, "__precinct")
    # Draw 0 takes every precinct once.
    drawn = precincts.withColumn("__draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
    uniform = F.pmod(F.xxhash64("__precinct", "__draw"), F.lit(1 << 32)) / (1 << 32)
    times = F.when(F.col("__draw") == 0, 1).otherwise(_poisson(uniform))
    totals = drawn.withColumn("__times", times).groupBy("__draw").agg(*[F.sum(F.col(c) * F.col("__times")).alias(c) for c in n + v])

    def election(i: int, code: str) -> Column:
        return F.struct(F.lit(code).alias("election"), F.col(n[i]).alias("n"), (1 - F.try_divide(F.coalesce(v[i], F.lit(0)), F.col(n[i]))).alias("w"))

    each = totals.select("__draw", F.inline(F.array(*[election(i, e.code) for i, e in enumerate(spec.elections)])))
    is_draw, ends = F.col("__draw") > 0, F.percentile(F.when(F.col("__draw") > 0, F.col("w")), F.array(F.lit(0.025), F.lit(0.975)))
    whole = lambda c: F.max(F.when(~is_draw, F.col(c)))
    result = each.groupBy("election").agg(F.coalesce(whole("n"), F.lit(0)).alias("eligible"), whole("w").alias("weight"), ends.alias("ends"))
    return result.select("election", "eligible", "weight", F.get("ends", F.lit(0)).alias("low"), F.get("ends", F.lit(1)).alias("high"))
