"""Jobs over the registration change feed, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicscore.operators import drift
from civicscore.operators import registrations as ops
from civicscore.plans.common import (
    REGISTRATION_CHANGES,
    score_distinct,
    short_score_columns,
    voter_file,
    voter_spec,
)
from civicscore.session import Scratch, job_path, write_table
from civicscore.sources.tables import read_table


def registration_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, REGISTRATION_CHANGES)


def current_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The voter file with the change feed merged in (lazy)."""
    return ops.apply_registration_changes(voter_file(spark, source_dir), registration_changes(spark, source_dir))


def apply_registration_changes(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current registration table, replacing the previous one, and return it.

    The result depends only on the inputs, so a rerun after a stop writes the same table.
    """
    out = output_dir or job_path(spark, "apply_registration_changes", source_dir, "current")
    return write_table(current_registrations(spark, source_dir), out)


def party_switchers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voters whose party after the change feed differs from the voter file's."""
    return ops.party_switchers(voter_file(spark, source_dir), current_registrations(spark, source_dir))


def new_registrations_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct new voters per month and county."""
    return ops.new_registrations_by_month(registration_changes(spark, source_dir))


def registration_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated version history of each voter's registration."""
    return ops.registration_history_scd2(voter_file(spark, source_dir), registration_changes(spark, source_dir))


def score_current_registrations(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the registrations as they stand after the change feed; written and returned."""
    spec = voter_spec(spark, source_dir)
    with Scratch(spark) as scratch:
        scored = score_distinct(current_registrations(spark, source_dir), spec, scratch=scratch)
        scored = scored.select(*short_score_columns(spec))
        return write_table(scored, output_dir or job_path(spark, "score_current_registrations", source_dir, "scored"))


def score_drift_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort sizes, maxima and mean scores of the registrations as they stood at each month's end."""
    spec = voter_spec(spark, source_dir)
    return drift.score_drift_by_month(voter_file(spark, source_dir), registration_changes(spark, source_dir), spec)
