"""Election weights, weighted votes, turnout totals and cohort normalization.

Scoring makes three passes over the voters whatever the number of elections:

1. one global aggregate gives every election's turnout (a single row of E counts);
2. one grouped aggregate gives every cohort's maximum (at most E + 1 rows);
3. the output, which meets both small results through broadcast joins.

Both small results have a size fixed by the calendar, not by the data, so
broadcasting them is safe at any scale. A ``MAX() OVER (PARTITION BY cohort)``
window would send every voter of a cohort to one task; the aggregate-then-join
form keeps normalization fully parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicscore.functions.dates import date_literal
from civicscore.operators.history import with_cleaned_votes
from civicscore.sources.voter_file import _q
from civicscore.spec import (
    EFFECTIVE_REG_DATE,
    NORMALIZED_TURNOUT,
    WEIGHTED_TURNOUT,
    YEAR_OF_BIRTH,
    VoterSpec,
)

_W = "__w_"


def _counts_row(cleaned: DataFrame, spec: VoterSpec) -> DataFrame:
    """One row holding, per election, the eligible count and the voted count."""
    aggs = []
    for i, e in enumerate(spec.elections):
        c = F.col(_q(e.cleaned))
        aggs.append(F.count(c).cast("bigint").alias(f"__n{i}"))
        aggs.append(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"__v{i}"))
    return cleaned.agg(*aggs)


def election_weights(cleaned: DataFrame, spec: VoterSpec) -> DataFrame:
    """Per election: ``eligible``, ``voted``, ``turnout_rate`` and ``weight = 1 - turnout_rate``.

    ``cleaned`` carries the ``<election>_cleaned`` columns. Rate and weight are null
    for an election nobody was eligible for, so it adds nothing to any total.
    One aggregate for all elections, then a tiny unpivot of its single row.
    """
    row = _counts_row(cleaned, spec)
    structs = [
        F.struct(
            F.lit(e.code).alias("election"),
            date_literal(e.date).alias("election_date"),
            F.col(f"__n{i}").alias("eligible"),
            F.col(f"__v{i}").alias("voted"),
        )
        for i, e in enumerate(spec.elections)
    ]
    long = row.select(F.explode(F.array(*structs)).alias("w")).select("w.*")
    rate = F.try_divide(F.col("voted").cast("double"), F.col("eligible").cast("double"))
    return long.withColumn("turnout_rate", rate).withColumn("weight", F.lit(1.0) - F.col("turnout_rate"))


def weights_row(cleaned: DataFrame, spec: VoterSpec) -> DataFrame:
    """A single row with one weight column per election (internal names)."""
    row = _counts_row(cleaned, spec)
    return row.select(
        *[
            (F.lit(1.0) - F.try_divide(F.col(f"__v{i}").cast("double"), F.col(f"__n{i}").cast("double"))).alias(
                f"{_W}{i}"
            )
            for i in range(len(spec.elections))
        ]
    )


def saved_weights_row(weights: DataFrame, spec: VoterSpec) -> DataFrame:
    """The row of :func:`weights_row` from a saved table of ``election`` and ``weight``."""
    of = lambda e: F.max(F.when(F.col("election") == F.lit(e.code), F.col("weight")))
    return weights.agg(*[of(e).alias(f"{_W}{i}") for i, e in enumerate(spec.elections)])


def with_weighted_votes(cleaned: DataFrame, spec: VoterSpec, weights: DataFrame | None = None) -> DataFrame:
    """Add ``<election>_weighted`` = cleaned vote times the election's weight.

    The weights come from ``cleaned`` itself unless given. Their single row is
    broadcast; null cleaned values and null weights stay null.
    """
    if weights is None:
        weights = weights_row(cleaned, spec)
    joined = cleaned.crossJoin(F.broadcast(weights))
    joined = joined.withColumns(
        {e.weighted: (F.col(_q(e.cleaned)).cast("double") * F.col(f"{_W}{i}")) for i, e in enumerate(spec.elections)}
    )
    return joined.drop(*[f"{_W}{i}" for i in range(len(spec.elections))])


def weighted_turnout_expr(spec: VoterSpec):
    """Sum of the non-null weighted votes, oldest first; 0.0 when all are null."""
    total = F.lit(0.0)
    for c in spec.weighted_columns:
        total = total + F.coalesce(F.col(_q(c)), F.lit(0.0))
    return total


def with_weighted_turnout(df: DataFrame, spec: VoterSpec) -> DataFrame:
    return df.withColumn(WEIGHTED_TURNOUT, weighted_turnout_expr(spec))


def cohort_max(df: DataFrame, cohort_col: str = EFFECTIVE_REG_DATE, value_col: str = WEIGHTED_TURNOUT) -> DataFrame:
    """Per cohort: ``cohort_size`` rows and ``cohort_max``, the largest value.

    A grouped aggregate with map-side combine, so a cohort holding most voters
    costs no more than any other.
    """
    return df.groupBy(_q(cohort_col)).agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"),
        F.max(_q(value_col)).alias("cohort_max"),
    )


def with_normalized_turnout(
    df: DataFrame,
    cohort_col: str = EFFECTIVE_REG_DATE,
    value_col: str = WEIGHTED_TURNOUT,
    out_col: str = NORMALIZED_TURNOUT,
    bounded_cohorts: bool = True,
    saved_maxima: DataFrame | None = None,
) -> DataFrame:
    """Divide ``value_col`` by its cohort's maximum; null where that maximum is 0.

    The maxima are those of ``df`` unless ``saved_maxima``, a table written from
    :func:`cohort_max`, is given; cohorts it lacks then get null.

    ``bounded_cohorts`` says the cohort count has a bound independent of the data
    (first-election and birth-year cohorts do), so the maxima are broadcast. For an
    arbitrary cohort column the join is left to adaptive execution, which broadcasts
    only when the measured maxima are small.
    """
    maxima = cohort_max(df, cohort_col, value_col) if saved_maxima is None else saved_maxima
    maxima = maxima.select(
        F.col(_q(cohort_col)).alias("__cohort"), F.col("cohort_max").alias("__cohort_max")
    )
    if bounded_cohorts:
        maxima = F.broadcast(maxima)
    joined = df.join(maxima, F.col(_q(cohort_col)).eqNullSafe(F.col("__cohort")), "left")
    normalized = F.try_divide(F.col(_q(value_col)), F.col("__cohort_max"))
    return joined.withColumn(out_col, normalized).drop("__cohort", "__cohort_max")


def score_voters(prepared: DataFrame, spec: VoterSpec, keep_eligibility: bool = False) -> DataFrame:
    """Clean, weight, total and normalize: the full scoring chain, as one lazy plan.

    ``prepared`` holds the scoring columns and ``year_of_birth``; cleaned votes that it
    already has stand for the raw history cells. Output columns: the
    role columns, ``year_of_birth``, ``effective_reg_date``, the cleaned columns, the
    weighted columns, ``weighted_turnout`` and ``normalized_turnout``.
    """
    has_votes = set(spec.cleaned_columns) <= set(prepared.columns)
    cleaned = prepared if has_votes else with_cleaned_votes(prepared, spec, keep_eligibility=keep_eligibility)
    weighted = with_weighted_turnout(with_weighted_votes(cleaned, spec), spec)
    normalized = with_normalized_turnout(weighted)
    known = {*spec.scoring_columns, *spec.cleaned_columns, YEAR_OF_BIRTH, EFFECTIVE_REG_DATE}
    extra = [c for c in prepared.columns if c not in known]
    cols = (
        list(spec.role_columns)
        + [YEAR_OF_BIRTH, EFFECTIVE_REG_DATE]
        + list(spec.cleaned_columns)
        + list(spec.weighted_columns)
        + [WEIGHTED_TURNOUT, NORMALIZED_TURNOUT]
        + (["eligibility_date"] if keep_eligibility else [])
        + extra
    )
    return normalized.select(*[_q(c) for c in cols])
