"""Shared steps of the jobs: the run configuration, the kept rows and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.operators.history import with_cleaned_votes
from civicscore.operators.prepare import (
    distinct_voter_rows,
    filter_parties,
    prepare_voters,
    with_year_of_birth,
)
from civicscore.operators.scoring import score_voters
from civicscore.session import Scratch, materialize
from civicscore.sources.calendar import load_calendar, read_election_calendar
from civicscore.sources.tables import read_table, table_path
from civicscore.sources.voter_file import select_voter_columns
from civicscore.spec import YEAR_OF_BIRTH, VoterSpec

VOTER_FILE = "voter_file"
CALENDAR = "election_calendar"
VOTE_HISTORY = "vote_history"
REGISTRATION_CHANGES = "registration_changes"
TURNOUT_LABELS = "turnout_labels"
VOTER_ROLL = "voter_roll"
VOTER_EXPORT = "voter_export"


def voter_spec(spark: SparkSession, source_dir: str, **options) -> VoterSpec:
    """The run configuration: the calendar of ``source_dir`` plus ``options``."""
    return load_calendar(read_election_calendar(spark, table_path(source_dir, CALENDAR)), **options)


def voter_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, VOTER_FILE)


def checked_roll(spark: SparkSession, source_dir: str, spec: VoterSpec) -> DataFrame:
    """The prepared voter roll; fails on an unreadable birth date even if no later step reads it."""
    prepared = prepare_voters(read_table(spark, source_dir, VOTER_ROLL), spec)
    prepared.agg(F.max(YEAR_OF_BIRTH)).first()
    return prepared


def distinct_kept(
    voters: DataFrame,
    spec: VoterSpec,
    keep_min: tuple[str, ...] = (),
    checkpoint: bool = True,
    scratch: Scratch | None = None,
    cleaned: bool = False,
) -> DataFrame:
    """K: kept rows, rows equal in every scoring column taken once, with ``n_copies``.

    ``keep_min`` columns carry their smallest value over the copies. With
    ``checkpoint`` (for jobs that read K more than once, such as scoring's three
    passes) K is written once and an empty K fails the job; a job that reads K once
    keeps it lazy. With ``scratch`` the written copy is removed when the job ends.
    With ``cleaned`` K holds the first recorded election and the cleaned votes instead of
    the raw history cells, so later passes don't parse and compare text again.
    """
    kept = filter_parties(select_voter_columns(voters, spec, keep=keep_min), spec)
    k = distinct_voter_rows(kept, spec, keep_min=keep_min)
    if cleaned:
        k = with_cleaned_votes(k, spec).drop(*[e.code for e in spec.elections])
    if not checkpoint:
        return k
    k = scratch.table(k) if scratch is not None else materialize(k)
    if k.isEmpty():
        raise ValueError(
            "no voter-file row is kept"
            + (f" by parties {', '.join(spec.party_filter)}" if spec.party_filter else "")
        )
    return k


def score_distinct(
    voters: DataFrame, spec: VoterSpec, keep_min: tuple[str, ...] = (), scratch: Scratch | None = None
) -> DataFrame:
    """Score K: per-voter history columns, weights and cohort maxima taken over K."""
    k = distinct_kept(voters, spec, keep_min=keep_min, scratch=scratch, cleaned=True)
    return score_voters(with_year_of_birth(k, spec), spec)


SCORE_COLUMNS = (
    "voter_id",
    "party",
    "dob",
    "reg_date",
    "year_of_birth",
    "effective_reg_date",
    "weighted_turnout",
    "normalized_turnout",
)


def full_score_columns(spec: VoterSpec) -> list[str]:
    return (
        list(spec.role_columns)
        + ["year_of_birth", "effective_reg_date"]
        + list(spec.cleaned_columns)
        + list(spec.weighted_columns)
        + ["weighted_turnout", "normalized_turnout"]
    )


def short_score_columns(spec: VoterSpec) -> list[str]:
    return list(spec.role_columns) + list(SCORE_COLUMNS[4:])
