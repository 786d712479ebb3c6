"""Scores of the registrations as they stood at the end of each month.

Nobody is scored once per month. Voters with the same first election and the same cleaned votes
always have the same score, so each registration only adds itself to such a group in the month it
appears and leaves it in the month it ends. Weights, maxima and means of a month follow
from the sizes of the groups, and a maximum survives the removal of any voter.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicscore.functions.dates import date_literal
from civicscore.operators.history import with_cleaned_votes
from civicscore.operators.prepare import filter_parties, with_year_of_birth
from civicscore.operators.registrations import registration_history_scd2
from civicscore.session import materialize
from civicscore.sources.voter_file import _q, select_voter_columns
from civicscore.spec import EFFECTIVE_REG_DATE, YEAR_OF_BIRTH, VoterSpec


def monthly_registrations(voters: DataFrame, changes: DataFrame, spec: VoterSpec, first_month, n_months: int) -> DataFrame:
    """Distinct kept rows with the months at whose end they exist: from ``start`` to before ``end``, counted from 0.

    A row that comes back has several spans; they never overlap.
    """
    number = lambda c: (F.year(c) * 12 + F.month(c) - (first_month.year * 12 + first_month.month)).cast("int")
    versions = filter_parties(registration_history_scd2(select_voter_columns(voters, spec), changes), spec)
    row = [_q(c) for c in spec.scoring_columns]
    spans = versions.select(
        *row,
        F.coalesce(number("valid_from"), F.lit(0)).alias("start"),
        F.coalesce(number("valid_to"), F.lit(n_months)).alias("end"),
    )
    # At most one span for each row and month is left, however often a voter changes.
    spans = spans.where("start < end").groupBy(*row, "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy(*row).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end")


def score_drift_by_month(voters: DataFrame, changes: DataFrame, spec: VoterSpec) -> DataFrame:
    """Per month of the change feed and first-election cohort: voters, largest weighted turnout, mean score.

    Each month counts the changes made before it ends, and has its own election weights and
    maxima. Months without changes are included; a feed without changes gives no rows. A month in which no
    row is kept fails the job, as scoring does.
    """
    month_of = F.trunc(F.to_date("changed_at"), "month")
    span = changes.agg(F.min(month_of).alias("first"), F.max(month_of).alias("last")).first()
    if span["first"] is None:
        columns = "month date, effective_reg_date date, voters bigint, max_weighted_turnout double, mean_score double"
        return voters.sparkSession.createDataFrame([], columns)
    n_months = (span["last"].year - span["first"].year) * 12 + span["last"].month - span["first"].month + 1

    rows = monthly_registrations(voters, changes, spec, span["first"], n_months)
    cleaned = with_cleaned_votes(with_year_of_birth(rows, spec), spec)
    group = [EFFECTIVE_REG_DATE, *[_q(c) for c in spec.cleaned_columns]]
    step = lambda month, change: F.struct(F.col(month).alias("month"), F.lit(change).alias("change"))
    steps = cleaned.select(*group, YEAR_OF_BIRTH, F.explode(F.array(step("start", 1), step("end", -1))).alias("s"))
    steps = steps.where(F.col("s.month") < n_months).groupBy(*group, "s.month")
    # The birth year is written only so that an unreadable birth date fails the job.
    steps = materialize(steps.agg(F.sum("s.change").alias("change"), F.max(YEAR_OF_BIRTH).alias(YEAR_OF_BIRTH)))

    lasting = steps.select(*group, "change", F.explode(F.sequence("month", F.lit(n_months - 1))).alias("month"))
    sizes = lasting.groupBy(*group, "month").agg(F.sum("change").alias("n")).where("n > 0")
    votes = [F.col(_q(c)) for c in spec.cleaned_columns]
    turnout = [F.try_divide(F.sum(v * F.col("n")).cast("double"), F.sum(F.when(v.isNotNull(), F.col("n"))).cast("double")) for v in votes]
    weights = materialize(sizes.groupBy("month").agg(*[(F.lit(1.0) - t).alias(f"__w{i}") for i, t in enumerate(turnout)]))
    if weights.count() < n_months:
        raise ValueError("no registration is kept at the end of some month")

    total = reduce(add, [F.coalesce(v.cast("double") * F.col(f"__w{i}"), F.lit(0.0)) for i, v in enumerate(votes)], F.lit(0.0))
    scored = sizes.join(F.broadcast(weights), "month").withColumn("total", total)  # weights: one row a month
    cohorts = scored.groupBy("month", EFFECTIVE_REG_DATE).agg(
        F.sum("n").alias("voters"),
        F.max("total").alias("max_weighted_turnout"),
        F.sum(F.col("total") * F.col("n")).alias("sum"),
    )
    return cohorts.select(
        F.add_months(date_literal(span["first"]), F.col("month")).alias("month"),
        EFFECTIVE_REG_DATE,
        "voters",
        "max_weighted_turnout",
        F.try_divide(F.col("sum"), F.col("max_weighted_turnout") * F.col("voters")).alias("mean_score"),
    )
