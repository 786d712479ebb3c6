"""Jobs over the ballot-record feed (``vote_history``), each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicscore.operators import feed as ops
from civicscore.operators import prepare
from civicscore.operators.impute import impute_recent_registrants
from civicscore.operators.scoring import score_voters
from civicscore.plans.common import (
    VOTE_HISTORY,
    VOTER_ROLL,
    score_distinct,
    short_score_columns,
    voter_file,
    voter_spec,
)
from civicscore.session import Scratch, job_path, write_table
from civicscore.sources.tables import read_table
from civicscore.sources.voter_file import select_voter_columns


def vote_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, VOTE_HISTORY)


def dedupe_vote_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The feed without re-delivered copies, written and returned."""
    out = ops.dedupe_vote_history(vote_history(spark, source_dir))
    return write_table(out, output_dir or job_path(spark, "dedupe_vote_history", source_dir, "records"))


def final_vote_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record that stands for each voter and election."""
    return ops.final_vote_record(vote_history(spark, source_dir))


def build_history_from_feed(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The feed pivoted to one wide history row per voter with a counted record, written and returned."""
    spec = voter_spec(spark, source_dir)
    wide = ops.build_history_from_feed(vote_history(spark, source_dir), spec)
    return write_table(wide, output_dir or job_path(spark, "build_history_from_feed", source_dir, "history"))


def reconcile_history_with_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voter-election pairs where the voter file and the feed disagree."""
    spec = voter_spec(spark, source_dir)
    return ops.reconcile_history_with_file(voter_file(spark, source_dir), vote_history(spark, source_dir), spec)


def history_voters_missing_from_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed voters absent from the voter file."""
    return ops.history_voters_missing_from_file(voter_file(spark, source_dir), vote_history(spark, source_dir))


def turnout_by_county_election(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted voters, absentee voters and records per election and county."""
    return ops.turnout_by_county_election(vote_history(spark, source_dir))


def late_history_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records loaded 31 or more days after election day."""
    spec = voter_spec(spark, source_dir)
    return ops.late_history_records(vote_history(spark, source_dir), spec)


def early_vote_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and running counts of counted records up to each election day."""
    spec = voter_spec(spark, source_dir)
    return ops.early_vote_cumulative(vote_history(spark, source_dir), spec)


def multiple_counted_ballots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voters with more than one counted record in an election."""
    return ops.multiple_counted_ballots(vote_history(spark, source_dir))


def vote_method_mix_by_election(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of counted final records by voting method per election."""
    return ops.vote_method_mix_by_election(ops.final_vote_record(vote_history(spark, source_dir)))


def approx_distinct_voters_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and approximate distinct voters per county of the feed."""
    return ops.approx_distinct_voters_by_county(vote_history(spark, source_dir))


def score_from_history_feed(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the voter file with its history cells rebuilt from the feed; written and returned."""
    spec = voter_spec(spark, source_dir)
    history = ops.build_history_from_feed(vote_history(spark, source_dir), spec)
    rows = ops.replace_history_cells(voter_file(spark, source_dir), history, spec)
    with Scratch(spark) as scratch:
        scored = score_distinct(rows, spec, scratch=scratch).select(*short_score_columns(spec))
        return write_table(scored, output_dir or job_path(spark, "score_from_history_feed", source_dir, "scored"))


def score_with_filled_gaps(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score and impute the voter roll after its missing election cells are taken from the feed; written and returned."""
    spec = voter_spec(spark, source_dir)
    roll = select_voter_columns(read_table(spark, source_dir, VOTER_ROLL), spec)
    history = ops.build_history_from_feed(vote_history(spark, source_dir), spec)
    with Scratch(spark) as scratch:
        filled = scratch.table(ops.fill_history_gaps(prepare.filter_parties(roll, spec), history, spec))
        prepare.prepare_voters(filled, spec)  # fails on an empty or repeated kept set
        scored = impute_recent_registrants(score_voters(prepare.with_year_of_birth(filled, spec), spec), spec)
        columns = ["filled_cells", "effective_reg_date", "weighted_turnout", "normalized_turnout", "n_eligible", "imputed_turnout"]
        out = output_dir or job_path(spark, "score_with_filled_gaps", source_dir, "scored")
        return write_table(scored.select(spec.id_col, *columns), out)
