"""Scoring jobs over a data directory: each takes ``(spark, source_dir)`` and returns a DataFrame.

The data directory holds ``voter_file`` and ``election_calendar`` (and, for other jobs,
the feeds). Jobs whose output is a deliverable write it under the session's shared
folder (see :mod:`civicscore.session`), replacing any earlier run, and return the
written table.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.functions.dates import parse_text_date
from civicscore.operators import deliveries, history, prepare, reports, scoring
from civicscore.operators.impute import impute_recent_registrants as impute_scores
from civicscore.plans.common import (
    VOTER_EXPORT,
    VOTER_ROLL,
    checked_roll,
    distinct_kept,
    full_score_columns,
    score_distinct,
    short_score_columns,
    voter_file,
    voter_spec,
)
from civicscore.session import Scratch, job_path, materialize, write_table, write_tables
from civicscore.sources.tables import read_table
from civicscore.sources.voter_file import check_voter_columns, export_records, select_voter_columns
from civicscore.spec import EFFECTIVE_REG_DATE, YEAR_OF_BIRTH, VoterSpec


def load_voter_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The voter file cut to role and election columns (oldest first), values unchanged."""
    spec = voter_spec(spark, source_dir)
    return select_voter_columns(voter_file(spark, source_dir), spec)


def filter_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voter-file rows whose party is exactly DEM, REP or UNA; every column kept."""
    spec = voter_spec(spark, source_dir)
    vf = voter_file(spark, source_dir)
    check_voter_columns(vf, spec)
    return prepare.filter_parties(vf, spec)


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after the party filter; fails when the filter keeps nothing."""
    spec = voter_spec(spark, source_dir)
    counts = prepare.audit_row_counts(voter_file(spark, source_dir), spec)
    rows_in, rows_kept = prepare.check_rows_kept(counts, spec)
    return spark.createDataFrame([(rows_in, rows_kept)], "rows_in bigint, rows_kept bigint")


def prepare_voters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projected, filtered and checked rows of the voter roll with ``year_of_birth``.

    Fails on an empty kept set, on repeated kept rows and on an unreadable birth date.
    """
    return checked_roll(spark, source_dir, voter_spec(spark, source_dir))


def find_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of kept rows repeating in every scoring column, with ``n_copies``."""
    spec = voter_spec(spark, source_dir)
    kept = prepare.filter_parties(select_voter_columns(voter_file(spark, source_dir), spec), spec)
    return prepare.find_duplicates(kept, spec)


def find_duplicate_voter_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voter ids on more than one kept row."""
    spec = voter_spec(spark, source_dir)
    kept = prepare.filter_parties(select_voter_columns(voter_file(spark, source_dir), spec), spec)
    return prepare.find_duplicate_voter_ids(kept, spec)


def with_year_of_birth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every voter-file row's year of birth; an unparseable present birth date fails the job."""
    spec = voter_spec(spark, source_dir)
    vf = voter_file(spark, source_dir).select("voter_id", F.col("dob").cast("string").alias("dob"))
    return prepare.with_year_of_birth(vf, spec)


def with_effective_reg_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every voter-file row's first recorded election date."""
    spec = voter_spec(spark, source_dir)
    vf = select_voter_columns(voter_file(spark, source_dir), spec)
    return history.with_effective_reg_date(vf, spec).select(spec.id_col, EFFECTIVE_REG_DATE)


def with_eligibility_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every voter-file row's eligibility date."""
    spec = voter_spec(spark, source_dir)
    vf = select_voter_columns(voter_file(spark, source_dir), spec)
    return history.with_eligibility_date(vf, spec).select(
        spec.id_col, spec.reg_col, EFFECTIVE_REG_DATE, "eligibility_date"
    )


def with_cleaned_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every voter-file row's cleaned votes: 1, 0 or null (not eligible) per election."""
    spec = voter_spec(spark, source_dir)
    vf = select_voter_columns(voter_file(spark, source_dir), spec)
    return history.with_cleaned_votes(vf, spec).select(spec.id_col, *spec.cleaned_columns)


def election_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per election over K: eligible, voted, turnout rate and weight (one pass over K)."""
    spec = voter_spec(spark, source_dir)
    k = distinct_kept(voter_file(spark, source_dir), spec, checkpoint=False)
    return scoring.election_weights(history.with_cleaned_votes(k, spec), spec)


def with_weighted_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per K row: each cleaned vote times its election's weight."""
    spec = voter_spec(spark, source_dir)
    k = distinct_kept(voter_file(spark, source_dir), spec)
    weighted = scoring.with_weighted_votes(history.with_cleaned_votes(k, spec), spec)
    return weighted.select(spec.id_col, *spec.weighted_columns)


def with_weighted_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per K row: the total of its weighted votes."""
    spec = voter_spec(spark, source_dir)
    k = distinct_kept(voter_file(spark, source_dir), spec)
    weighted = scoring.with_weighted_votes(history.with_cleaned_votes(k, spec), spec)
    return scoring.with_weighted_turnout(weighted, spec).select(spec.id_col, "weighted_turnout")


def cohort_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first-election cohort of K: its size and highest weighted turnout."""
    spec = voter_spec(spark, source_dir)
    k = distinct_kept(voter_file(spark, source_dir), spec)
    weighted = scoring.with_weighted_votes(history.with_cleaned_votes(k, spec), spec)
    return scoring.cohort_max(scoring.with_weighted_turnout(weighted, spec))


def with_normalized_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per K row: weighted turnout scaled by its cohort's maximum."""
    spec = voter_spec(spark, source_dir)
    scored = score_distinct(voter_file(spark, source_dir), spec)
    return scored.select(spec.id_col, EFFECTIVE_REG_DATE, "weighted_turnout", "normalized_turnout")


def score_voter_file(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every kept row; fails on missing columns, an empty kept set or repeated kept rows.

    The input is the repaired voter roll, in which no voter repeats. The scored table is
    written (replacing an earlier run) and returned.
    """
    spec = voter_spec(spark, source_dir)
    prepared = prepare.prepare_voters(read_table(spark, source_dir, VOTER_ROLL), spec)
    scored = scoring.score_voters(prepared, spec).select(*full_score_columns(spec))
    return write_table(scored, output_dir or job_path(spark, "score_voter_file", source_dir, "scored"))


def score_voter_file_dedup(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score K, counting repeated kept rows once; repeats go to a quarantine table.

    Writes ``<out>/scored`` and ``<out>/quarantine`` (each repeated row with its
    ``n_copies``), replacing earlier runs, and returns the scored table.
    """
    spec = voter_spec(spark, source_dir)
    out = output_dir or job_path(spark, "score_voter_file_dedup", source_dir)
    with Scratch(spark) as scratch:
        k = distinct_kept(voter_file(spark, source_dir), spec, scratch=scratch)
        scored = scoring.score_voters(prepare.with_year_of_birth(k, spec), spec).select(*full_score_columns(spec))
        write_tables({out + "/scored": scored, out + "/quarantine": k.where(F.col("n_copies") > 1)})
        return spark.read.parquet(out + "/scored")


def score_with_saved_weights(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the voter roll with the weights and cohort maxima of a run on the voter file.

    Scores stay comparable between deliveries, as a voter's score doesn't depend on the rest
    of the new file; values above 1 are possible. Writes ``<out>/weights`` and ``<out>/maxima``.
    """
    spec = voter_spec(spark, source_dir)
    out = output_dir or job_path(spark, "score_with_saved_weights", source_dir)
    with Scratch(spark) as scratch:
        k = distinct_kept(voter_file(spark, source_dir), spec, scratch=scratch)
        cleaned = history.with_cleaned_votes(prepare.with_year_of_birth(k, spec), spec)
        weighted = scoring.with_weighted_turnout(scoring.with_weighted_votes(cleaned, spec), spec)
        write_tables({out + "/weights": scoring.election_weights(cleaned, spec), out + "/maxima": scoring.cohort_max(weighted)})
    weights = scoring.saved_weights_row(spark.read.parquet(out + "/weights"), spec)
    cleaned = history.with_cleaned_votes(checked_roll(spark, source_dir, spec), spec)
    weighted = scoring.with_weighted_turnout(scoring.with_weighted_votes(cleaned, spec, weights), spec)
    scored = scoring.with_normalized_turnout(weighted, saved_maxima=spark.read.parquet(out + "/maxima"))
    return scored.select(spec.id_col, EFFECTIVE_REG_DATE, "weighted_turnout", "normalized_turnout")


def flag_suspect_elections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elections in which none or all of the eligible voters voted, overall or in one county.

    History is probably missing there and distorts the scores. A warning names each
    election with no votes at all.
    """
    spec = voter_spec(spark, source_dir)
    checked_roll(spark, source_dir, spec)
    roll = select_voter_columns(read_table(spark, source_dir, VOTER_ROLL), spec, keep=("county_code",))
    cleaned = history.with_cleaned_votes(prepare.filter_parties(roll, spec), spec)
    suspect = materialize(reports.suspect_elections(cleaned, spec))
    silent = suspect.where("overall and problem = 'zero'").select("election").collect()  # at most one row an election
    if silent:
        warnings.warn("no eligible voter voted in " + ", ".join(sorted(r.election for r in silent)), stacklevel=2)
    return suspect.drop("overall")


def score_all_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every row with no party filter; weights and maxima over the whole file."""
    spec = voter_spec(spark, source_dir, parties=None)
    return score_distinct(voter_file(spark, source_dir), spec).select(*short_score_columns(spec))


def score_missing_reg_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score with a missing registration date read as the as_of date."""
    spec = voter_spec(spark, source_dir, missing_reg="as_of")
    return score_distinct(voter_file(spark, source_dir), spec).select(*short_score_columns(spec))


def score_by_birth_year_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize weighted turnout within birth-year cohorts.

    Years come from four-digit years, so there are at most 10,000 cohorts and the
    maxima are broadcast.
    """
    spec = voter_spec(spark, source_dir)
    k = distinct_kept(voter_file(spark, source_dir), spec)
    weighted = scoring.with_weighted_turnout(
        scoring.with_weighted_votes(history.with_cleaned_votes(prepare.with_year_of_birth(k, spec), spec), spec),
        spec,
    )
    normalized = scoring.with_normalized_turnout(weighted, cohort_col=YEAR_OF_BIRTH)
    return normalized.select(spec.id_col, YEAR_OF_BIRTH, "weighted_turnout", "normalized_turnout")


def score_by_registration_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize weighted turnout among voters who registered in the same year.

    Voters without a usable registration date have no cohort and so no normalized score.
    """
    spec = voter_spec(spark, source_dir)
    k = distinct_kept(voter_file(spark, source_dir), spec)
    cleaned = history.with_cleaned_votes(prepare.with_year_of_birth(k, spec), spec)
    weighted = scoring.with_weighted_turnout(scoring.with_weighted_votes(cleaned, spec), spec)
    registered = parse_text_date(F.col(spec.reg_col), spec.date_format, spec.date_shape)
    normalized = scoring.with_normalized_turnout(weighted.withColumn("reg_year", F.year(registered)), cohort_col="reg_year")
    score = F.when(F.col("reg_year").isNotNull(), F.col("normalized_turnout")).alias("normalized_turnout")
    return normalized.select(spec.id_col, "reg_year", "weighted_turnout", score)


def score_from_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score a delimited export kept as one row per text line, repeated rows counted once."""
    spec = voter_spec(spark, source_dir)
    records = export_records(read_table(spark, source_dir, VOTER_EXPORT), spec.scoring_columns)
    return score_distinct(records, spec).select(*short_score_columns(spec))


def impute_recent_registrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of short-history voters pulled toward established voters of their birth decade."""
    spec = voter_spec(spark, source_dir)
    scored = score_distinct(voter_file(spark, source_dir), spec)
    imputed = impute_scores(scored, spec)
    return imputed.select(spec.id_col, YEAR_OF_BIRTH, "n_eligible", "normalized_turnout", "imputed_turnout")


def score_and_impute(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score K and impute short histories; writes and returns the table."""
    spec = voter_spec(spark, source_dir)
    with Scratch(spark) as scratch:
        scored = score_distinct(voter_file(spark, source_dir), spec, scratch=scratch)
        imputed = impute_scores(scored, spec).select(*short_score_columns(spec), "n_eligible", "imputed_turnout")
        return write_table(imputed, output_dir or job_path(spark, "score_and_impute", source_dir, "scored"))


def compare_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voters that the voter roll adds, drops or changes against the voter file."""
    spec = voter_spec(spark, source_dir)
    return deliveries.compare_deliveries(voter_file(spark, source_dir), read_table(spark, source_dir, VOTER_ROLL), spec)


def election_weight_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each election's weight in the voter roll with a 95% interval, from redrawn precincts."""
    spec = voter_spec(spark, source_dir)
    checked_roll(spark, source_dir, spec)
    roll = select_voter_columns(read_table(spark, source_dir, VOTER_ROLL), spec, keep=("precinct",))
    return deliveries.election_weight_intervals(history.with_cleaned_votes(prepare.filter_parties(roll, spec), spec), spec)
