"""Smoothed precinct turnout against dense normal equations, and its edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from civicscore.operators import smoothing
from civicscore.plans import reports

SCHEMA = "election string, county_code string, precinct string, eligible bigint, voted bigint"


def made_up_cells(seed=3, county_sd=0.08, precinct_sd=0.05):
    """Invented precincts: three elections, counties of 1 to 9 precincts, 3 to 400 voters each."""
    random = np.random.default_rng(seed)
    rows = []
    for election, mean in (("g1", 0.6), ("g2", 0.4), ("p3", 0.25)):
        for county in range(12):
            level = mean + random.normal(0, county_sd)
            for precinct in range(1 + county * 3 % 9):
                n = int(random.integers(3, 400))
                rate = float(np.clip(level + random.normal(0, precinct_sd), 0.01, 0.99))
                rows.append((election, f"{county:03d}", f"{county:03d}-{precinct}", n, int(random.binomial(n, rate))))
    return rows


def smoothed(spark, rows):
    cells = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "voted / eligible AS raw_turnout")
    return {tuple(r)[:3]: r.smoothed_turnout for r in smoothing.smooth_precinct_turnout(cells).collect()}


def dense(rows, a, b):
    """Log-likelihood and expected rates from full covariance matrices, one for each election."""
    value, expected = 0.0, {}
    for election in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == election]
        n, votes = np.array([r[3] for r in own]), np.array([r[4] for r in own])
        overall, y = votes.sum() / n.sum(), votes / n
        county = np.array([r[1] for r in own])
        signal = a * (county[:, None] == county[None, :]) + b * np.eye(len(own))
        inverse = np.linalg.inv(signal + np.diag(overall * (1 - overall) / n))
        mean = inverse.sum(axis=0) @ y / inverse.sum()
        value += (np.linalg.slogdet(inverse)[1] - (y - mean) @ inverse @ (y - mean)) / 2
        expected |= {r[:3]: e for r, e in zip(own, mean + signal @ inverse @ (y - mean))}
    return value, expected


@pytest.mark.parametrize("sds", [(0.08, 0.05), (0.0, 0.06), (0.0, 0.0)])
def test_variances_maximize_the_likelihood_and_give_expected_rates(spark, sds):
    rows = made_up_cells(5, *sds)
    cells = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "voted / eligible AS raw_turnout")
    overall = cells.groupBy("election").agg({"voted": "sum", "eligible": "sum"}).selectExpr("election", "`sum(voted)` / `sum(eligible)` AS r")
    a, b = smoothing.fit_variances(cells.join(overall, "election").selectExpr("*", "r * (1 - r) / eligible AS noise"))
    best, expected = dense(rows, a, b)
    for other_a in (0, a / 2, a * 0.99, a * 1.01, a * 2, 1e-4, 1e-2):
        for other_b in (0, b / 2, b * 0.99, b * 1.01, b * 2, 1e-4, 1e-2):
            assert dense(rows, other_a, other_b)[0] <= best + 1e-9
    got = smoothed(spark, rows)
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=1e-7) for k in got)


def test_elections_without_or_with_all_votes_keep_their_rate(spark):
    plain = [("s0", "001", "a", 5, 0), ("s0", "002", "b", 7, 0), ("s1", "001", "a", 4, 4)]
    assert smoothed(spark, plain) == {r[:3]: r[4] / r[3] for r in plain}
    rows = made_up_cells()
    alone, together = smoothed(spark, rows), smoothed(spark, rows + plain)
    assert {k: together[k] for k in alone} == pytest.approx(alone, abs=1e-9)
    assert together["s0", "002", "b"] == 0.0 and together["s1", "001", "a"] == 1.0


def test_a_single_precinct_and_none(spark):
    assert smoothed(spark, [("g1", "001", "a", 10, 4)]) == {("g1", "001", "a"): pytest.approx(0.4)}
    assert smoothed(spark, []) == {}


def test_smoothed_rates_are_closer_to_the_truth_than_raw_ones(spark):
    random = np.random.default_rng(11)
    truth = {(f"{c:03d}", str(p)): float(np.clip(0.5 + level + random.normal(0, 0.04), 0, 1)) for c in range(30) for level in [random.normal(0, 0.08)] for p in range(6)}
    rows = [("g1", c, p, 12, int(random.binomial(12, rate))) for (c, p), rate in truth.items()]
    got = smoothed(spark, rows)
    error = lambda rates: sum((rates[k] - t) ** 2 for k, t in truth.items())
    assert error({k[1:]: v for k, v in got.items()}) < error({r[1:3]: r[4] / r[3] for r in rows}) / 3


def test_job_covers_every_precinct(spark, sf0001):
    rows = reports.smooth_precinct_turnout(spark, sf0001).collect()
    assert rows and len({tuple(r)[:3] for r in rows}) == len(rows)
    assert all(r.eligible > 0 and 0 <= r.smoothed_turnout <= 1 and r.raw_turnout == r.voted / r.eligible for r in rows)
