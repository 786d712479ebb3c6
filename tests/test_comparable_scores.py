"""Scores by saved weights, elections with suspect turnout and repeated ballots, on small cases."""

import datetime as dt

import pytest

from civicscore.operators.feed import multiple_counted_ballots
from civicscore.plans import scoring


def test_saved_weights_score_like_their_own_run(spark, sf0001, tmp_path):
    own = {r.voter_id: r for r in scoring.score_voter_file_dedup(spark, sf0001, str(tmp_path / "own")).collect()}
    rows = scoring.score_with_saved_weights(spark, sf0001, str(tmp_path / "saved")).collect()
    weights = {r.election: r.weight for r in spark.read.parquet(str(tmp_path / "saved/weights")).collect()}
    maxima = {r.effective_reg_date: r.cohort_max for r in spark.read.parquet(str(tmp_path / "saved/maxima")).collect()}
    roll = {r.voter_id: r for r in scoring.score_voter_file(spark, sf0001, str(tmp_path / "roll")).collect()}
    assert own and len(rows) == len(roll)
    for r in rows:
        votes = roll[r.voter_id]
        total = sum((votes[f"{e}_cleaned"] or 0) * (w or 0.0) for e, w in weights.items())
        assert r.weighted_turnout == pytest.approx(total)
        top = maxima.get(r.effective_reg_date)
        assert r.normalized_turnout == (pytest.approx(total / top) if top else None)


def test_suspect_elections_equal_counts(spark, sf0001, tmp_path):
    got = {tuple(r) for r in scoring.flag_suspect_elections(spark, sf0001).collect()}
    county = {r.voter_id: r.county_code for r in spark.read.parquet(sf0001 + "/voter_roll.parquet").collect()}
    counts = {}
    for r in scoring.score_voter_file(spark, sf0001, str(tmp_path / "roll")).collect():
        for column, vote in r.asDict().items():
            if column.endswith("_cleaned") and vote is not None:
                for group in ("all", None), ("county", county[r.voter_id]):
                    n = counts.setdefault((column.removesuffix("_cleaned"), group), [0, 0])
                    n[0] += 1
                    n[1] += vote
    want = {(e, g[1], n, v, "full" if v else "zero") for (e, g), (n, v) in counts.items() if v in (0, n)}
    assert got == want and got


def test_voter_with_two_counted_ballots(spark):
    # Made-up ballots: one voter counted twice, one record delivered twice, one ballot rejected.
    day = lambda n: dt.datetime(2022, 11, n)
    rows = [(1, 7, "ACCEPTED", day(1)), (2, 7, "CURED", day(3)), (3, 8, "ACCEPTED", day(1)), (3, 8, "ACCEPTED", day(1)), (4, 8, "REJECTED", day(2))]
    feed = spark.createDataFrame(rows, "record_id long, voter_id long, ballot_status string, recorded_at timestamp")
    feed = feed.selectExpr("*", "'g2022' as election_code")
    assert [tuple(r) for r in multiple_counted_ballots(feed).collect()] == [(7, "g2022", 2, day(1), day(3))]
