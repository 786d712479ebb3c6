"""Report, quality and model jobs, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.operators import evaluation, impute, model, prepare, quality, reports, smoothing
from civicscore.operators.history import is_unusable_registration, with_cleaned_votes
from civicscore.operators.prepare import with_year_of_birth
from civicscore.operators.scoring import with_weighted_votes
from civicscore.plans.common import (
    TURNOUT_LABELS,
    VOTER_ROLL,
    checked_roll,
    distinct_kept,
    score_distinct,
    voter_file,
    voter_spec,
)
from civicscore.session import job_path, materialize, replace_outputs, sibling, write_tables
from civicscore.sources.tables import read_table
from civicscore.sources.voter_file import _q, check_voter_columns, select_voter_columns
from civicscore.spec import EFFECTIVE_REG_DATE, NORMALIZED_TURNOUT, WEIGHTED_TURNOUT, YEAR_OF_BIRTH

COUNTY = "county_code"


def _scored_with_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored K rows carrying the smallest county code among the rows each stands for."""
    spec = voter_spec(spark, source_dir)
    return score_distinct(voter_file(spark, source_dir), spec, keep_min=(COUNTY,))


def top_counties_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten counties with the highest mean normalized turnout."""
    return reports.top_counties_by_score(_scored_with_county(spark, source_dir), 10, COUNTY)


def score_rank_within_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each K row's percent rank of normalized turnout within its county."""
    ranked = reports.score_rank_within_county(_scored_with_county(spark, source_dir), COUNTY)
    return ranked.select("voter_id", COUNTY, NORMALIZED_TURNOUT, "county_percent_rank")


def _cleaned_k(spark: SparkSession, source_dir: str, checkpoint: bool = False, **options):
    spec = voter_spec(spark, source_dir, **options)
    k = distinct_kept(voter_file(spark, source_dir), spec, checkpoint=checkpoint)
    return with_cleaned_votes(with_year_of_birth(k, spec), spec), spec


def turnout_by_birth_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnout among eligible K rows per birth decade and election."""
    cleaned, spec = _cleaned_k(spark, source_dir)
    return reports.turnout_by_birth_decade(cleaned, spec)


def election_weights_by_party(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnout per election and raw party value over the whole file (no party filter)."""
    cleaned, spec = _cleaned_k(spark, source_dir, parties=None)
    return reports.election_weights_by_party(cleaned, spec)


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate score percentiles per first-election cohort."""
    spec = voter_spec(spark, source_dir)
    return reports.approx_score_quantiles(score_distinct(voter_file(spark, source_dir), spec))


def cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score distribution of each first-election cohort."""
    spec = voter_spec(spark, source_dir)
    scored = score_distinct(voter_file(spark, source_dir), spec)
    return reports.cohort_summary(scored, is_unusable_registration(spec), EFFECTIVE_REG_DATE)


def score_deciles_vs_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed next-election turnout per score decile."""
    spec = voter_spec(spark, source_dir)
    scored = score_distinct(voter_file(spark, source_dir), spec)
    return reports.score_deciles_vs_outcome(scored, read_table(spark, source_dir, TURNOUT_LABELS))


def county_party_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and 2022 general-election voters by county and party, with subtotals."""
    return reports.county_party_rollup(voter_file(spark, source_dir), election="g2022")


def fit_beta_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximum-likelihood beta prior of turnout per birth decade."""
    cleaned, spec = _cleaned_k(spark, source_dir)
    return impute.fit_beta_prior(impute.history_counts(cleaned, spec))


def bayes_smoothed_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posterior mean turnout per K row under its birth decade's prior."""
    cleaned, spec = _cleaned_k(spark, source_dir, checkpoint=True)
    counted = impute.history_counts(cleaned, spec)
    prior = impute.fit_beta_prior(counted)
    out = impute.bayes_smoothed_turnout(counted, prior)
    return out.select("voter_id", "birth_decade", "n_eligible", "n_voted", "smoothed_turnout")


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and malformed values per scoring column."""
    spec = voter_spec(spark, source_dir)
    vf = voter_file(spark, source_dir)
    check_voter_columns(vf, spec)
    return quality.data_quality_report(vf, spec)


def quarantine_unusable_registration(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split off rows with a missing or malformed registration date.

    Writes ``<out>/quarantine`` and ``<out>/clean`` and returns the quarantined rows.
    """
    spec = voter_spec(spark, source_dir)
    out = output_dir or job_path(spark, "quarantine_unusable_registration", source_dir)
    quarantined, clean = quality.split_unusable_registration(voter_file(spark, source_dir), spec)
    write_tables({out + "/clean": clean, out + "/quarantine": quarantined})
    return spark.read.parquet(out + "/quarantine").select("voter_id", COUNTY, spec.reg_col, "reason")


def unknown_vote_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """History cell values outside the known codes, per election."""
    spec = voter_spec(spark, source_dir)
    vf = voter_file(spark, source_dir)
    check_voter_columns(vf, spec)
    return quality.unknown_vote_codes(vf, spec)


def history_before_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """K rows whose first recorded election precedes their registration date."""
    spec = voter_spec(spark, source_dir)
    k = distinct_kept(voter_file(spark, source_dir), spec, checkpoint=False)
    return quality.history_before_registration(k, spec)


def turnout_model_train(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the turnout model on voters with ``voter_id % 5 != 0`` and score the others.

    Saves the fitted pipeline to ``<out>/model`` and the held-out predictions to
    ``<out>/predictions``; returns the predictions, one row per held-out voter.
    """
    spec = voter_spec(spark, source_dir)
    out = output_dir or job_path(spark, "turnout_model_train", source_dir)
    vf = voter_file(spark, source_dir)
    rows = select_voter_columns(vf, spec, keep=("status", COUNTY))
    labels = read_table(spark, source_dir, TURNOUT_LABELS).select("voter_id", "voted")
    examples, features = model.turnout_features(rows.join(labels, "voter_id"), spec)
    held_out = (F.col("voter_id") % 5) == 0
    fitted = model.train_turnout_model(examples.where(~held_out), features)
    written = {path: sibling(path) for path in (out + "/model", out + "/predictions")}
    fitted.write().save(written[out + "/model"])
    predicted = model.predict_turnout(fitted, examples.where(held_out))
    per_voter = predicted.groupBy("voter_id").agg(
        F.avg("p_vote").alias("p_vote"), F.max("voted").cast("int").alias("voted")
    )
    per_voter.write.parquet(written[out + "/predictions"])
    replace_outputs(spark, written)
    return spark.read.parquet(out + "/predictions")


def turnout_score_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each turnout score ranks voters by observed next-election turnout (ROC AUC).

    Scores: ``weighted_turnout``, ``normalized_turnout``, ``imputed_turnout`` (shrinkage
    toward the birth decade) and ``smoothed_turnout`` (beta-binomial posterior mean), over
    K rows whose voter has a label. Voters whose birth decade has no prior have no smoothed
    score; they are left out of every curve and counted in ``left_out``.
    """
    spec = voter_spec(spark, source_dir)
    scored = score_distinct(voter_file(spark, source_dir), spec)
    # Imputation and the prior read the scores several times.
    scored = materialize(scored.select("voter_id", YEAR_OF_BIRTH, *map(_q, spec.cleaned_columns), WEIGHTED_TURNOUT, NORMALIZED_TURNOUT))
    imputed = impute.impute_recent_registrants(scored, spec)
    counted = impute.history_counts(imputed.drop("n_eligible"), spec)
    prior = impute.fit_beta_prior(impute.history_counts(scored, spec))
    smoothed = impute.bayes_smoothed_turnout(counted, prior)
    labels = read_table(spark, source_dir, TURNOUT_LABELS).select("voter_id", "voted")
    scores = ["weighted_turnout", "normalized_turnout", "imputed_turnout", "smoothed_turnout"]
    labeled = materialize(smoothed.join(labels, "voter_id").select(*scores, "voted"))
    left_out = labeled.where(F.col("smoothed_turnout").isNull()).count()
    curves = reports.score_auc(labeled.where(F.col("smoothed_turnout").isNotNull()), scores)
    return curves.withColumn("left_out", F.lit(left_out).cast("bigint"))


def backtest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well scores built only from earlier elections tell voters from non-voters, for each election."""
    cleaned, spec = _cleaned_k(spark, source_dir, checkpoint=True)
    return evaluation.backtest_scores(with_weighted_votes(cleaned, spec), spec)


def forecast_precinct_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected number of voters per precinct, from scores calibrated on observed turnout."""
    spec = voter_spec(spark, source_dir)
    scored = score_distinct(voter_file(spark, source_dir), spec, keep_min=("precinct",)).select("voter_id", "precinct", NORMALIZED_TURNOUT)
    scored = evaluation.with_vote_probability(materialize(scored), read_table(spark, source_dir, TURNOUT_LABELS))
    return scored.groupBy("precinct").agg(F.count("*").alias("voters"), F.sum("p_vote").alias("expected_votes"))


def elections_to_first_vote(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many elections pass before new registrants first vote, per registration year."""
    cleaned, spec = _cleaned_k(spark, source_dir)
    return evaluation.elections_to_first_vote(cleaned, spec)


def smooth_precinct_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past turnout per precinct and election, small precincts drawn toward their county and the election."""
    spec = voter_spec(spark, source_dir)
    checked_roll(spark, source_dir, spec)
    roll = select_voter_columns(read_table(spark, source_dir, VOTER_ROLL), spec, keep=(COUNTY, "precinct"))
    cleaned = with_cleaned_votes(prepare.filter_parties(roll, spec), spec)
    return smoothing.smooth_precinct_turnout(materialize(smoothing.precinct_turnout(cleaned, spec)))
