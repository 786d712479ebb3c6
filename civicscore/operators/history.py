"""Per-voter history: first recorded election, eligibility and cleaned votes.

All three are row-local expressions over the wide layout, so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicscore.functions.dates import date_literal, parse_text_date
from civicscore.functions.votes import is_missing, is_voted, present
from civicscore.sources.voter_file import _q
from civicscore.spec import EFFECTIVE_REG_DATE, ELIGIBILITY_DATE, VoterSpec


def effective_reg_date_expr(spec: VoterSpec) -> Column:
    """Date of the oldest election whose cell is present; ``as_of`` when none is.

    Any value but null or the missing marker counts, a did-not-vote code included.
    """
    firsts = [
        F.when(present(F.col(_q(e.code)), spec.missing_text), date_literal(e.date)) for e in spec.elections
    ]
    return F.coalesce(*firsts, date_literal(spec.as_of))


def with_effective_reg_date(df: DataFrame, spec: VoterSpec) -> DataFrame:
    return df.withColumn(EFFECTIVE_REG_DATE, effective_reg_date_expr(spec))


def registration_date_expr(spec: VoterSpec) -> Column:
    """Parsed registration date; null when missing (unless ``missing_reg="as_of"``) or malformed."""
    reg = F.col(_q(spec.reg_col))
    parsed = parse_text_date(reg, spec.date_format, spec.date_shape)
    if spec.missing_reg == "as_of":
        return F.when(is_missing(reg, spec.missing_text), date_literal(spec.as_of)).otherwise(parsed)
    return parsed


def with_eligibility_date(df: DataFrame, spec: VoterSpec) -> DataFrame:
    """Add ``eligibility_date``: the earlier of registration and first recorded election.

    Null when the registration date is unusable. ``least`` skips nulls, so the guard
    is what keeps an unparseable registration from falling back to the history.
    Adds ``effective_reg_date`` first when it is absent.
    """
    if EFFECTIVE_REG_DATE not in df.columns:
        df = with_effective_reg_date(df, spec)
    reg = registration_date_expr(spec)
    eligible_from = F.when(reg.isNotNull(), F.least(reg, F.col(EFFECTIVE_REG_DATE)))
    return df.withColumn(ELIGIBILITY_DATE, eligible_from)


def cleaned_vote_expr(spec: VoterSpec, election, eligibility: Column) -> Column:
    """1 voted, 0 eligible without a vote (any other cell, missing included), null not eligible."""
    voted = is_voted(F.col(_q(election.code)), spec.voted_values)
    return F.when(eligibility <= date_literal(election.date), F.when(voted, 1).otherwise(0)).cast("int")


def with_cleaned_votes(df: DataFrame, spec: VoterSpec, keep_eligibility: bool = False) -> DataFrame:
    """Add one ``<election>_cleaned`` column per election, oldest first, in one projection.

    Registering on election day counts as eligible.
    """
    if ELIGIBILITY_DATE not in df.columns:
        df = with_eligibility_date(df, spec)
    eligibility = F.col(ELIGIBILITY_DATE)
    df = df.withColumns({e.cleaned: cleaned_vote_expr(spec, e, eligibility) for e in spec.elections})
    return df if keep_eligibility else df.drop(ELIGIBILITY_DATE)


def n_eligible_expr(spec: VoterSpec) -> Column:
    """Number of elections the voter was eligible for (non-null cleaned cells)."""
    return sum(
        (F.col(_q(c)).isNotNull().cast("int") for c in spec.cleaned_columns), F.lit(0)
    ).cast("int")


def n_voted_expr(spec: VoterSpec) -> Column:
    """Number of elections with a cleaned vote of 1."""
    return sum((F.coalesce(F.col(_q(c)), F.lit(0)) for c in spec.cleaned_columns), F.lit(0)).cast("int")


def is_unusable_registration(spec: VoterSpec) -> Column:
    """True when the registration date is missing or does not parse."""
    reg = F.col(_q(spec.reg_col))
    return parse_text_date(reg, spec.date_format, spec.date_shape).isNull()


__all__ = [
    "cleaned_vote_expr",
    "effective_reg_date_expr",
    "is_missing",
    "is_unusable_registration",
    "n_eligible_expr",
    "n_voted_expr",
    "registration_date_expr",
    "with_cleaned_votes",
    "with_effective_reg_date",
    "with_eligibility_date",
]
