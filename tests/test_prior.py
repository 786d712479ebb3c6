"""The beta-binomial prior against a brute-force search of the likelihood."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from civicscore.operators.impute import fit_beta_binomial
from civicscore.plans import reports


def loglik(a, b, n, x, w):
    """Beta-binomial log-likelihood without the binomial coefficient, from log-gamma."""
    total = 0.0
    for ni, xi, wi in zip(n, x, w):
        total += wi * (
            math.lgamma(xi + a) + math.lgamma(ni - xi + b) - math.lgamma(ni + a + b)
            - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))
        )
    return total


def brute_force(n, x, w):
    """Grid search in log space, refined around the best point until the step is tiny."""
    pairs: dict = {}
    for ni, xi, wi in zip(n, x, w):
        pairs[(int(ni), int(xi))] = pairs.get((int(ni), int(xi)), 0.0) + wi
    n = [k[0] for k in pairs]
    x = [k[1] for k in pairs]
    w = list(pairs.values())
    best = None
    la_lo, la_hi, lb_lo, lb_hi = -5.0, 8.0, -5.0, 8.0
    for _ in range(24):
        las = np.linspace(la_lo, la_hi, 21)
        lbs = np.linspace(lb_lo, lb_hi, 21)
        for la in las:
            for lb in lbs:
                v = loglik(math.exp(la), math.exp(lb), n, x, w)
                if best is None or v > best[0]:
                    best = (v, la, lb)
        step_a, step_b = (la_hi - la_lo) / 20, (lb_hi - lb_lo) / 20
        la_lo, la_hi = best[1] - 2 * step_a, best[1] + 2 * step_a
        lb_lo, lb_hi = best[2] - 2 * step_b, best[2] + 2 * step_b
    return math.exp(best[1]), math.exp(best[2])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fit_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(1, 16, size=300)
    p = rng.beta(2.0 + seed, 3.0, size=300)
    x = rng.binomial(n, p)
    w = np.ones_like(n, dtype=float)
    a, b = fit_beta_binomial(n, x, w)
    ba, bb = brute_force(n, x, w)
    assert math.isclose(a, ba, rel_tol=1e-3) and math.isclose(b, bb, rel_tol=1e-3)
    assert loglik(a, b, n, x, w) >= loglik(ba, bb, n, x, w) - 1e-9


def test_weights_equal_repeated_rows():
    n = np.array([3, 5, 5, 2, 7])
    x = np.array([1, 4, 0, 2, 3])
    a1, b1 = fit_beta_binomial(np.repeat(n, 3), np.repeat(x, 3), np.ones(15))
    a2, b2 = fit_beta_binomial(n, x, np.full(5, 3.0))
    assert math.isclose(a1, a2, rel_tol=1e-9) and math.isclose(b1, b2, rel_tol=1e-9)


def test_no_finite_maximizer():
    n = np.array([4, 6, 2])
    assert fit_beta_binomial(n, np.zeros(3, dtype=int), np.ones(3)) == (None, None)  # nobody voted
    assert fit_beta_binomial(n, n.copy(), np.ones(3)) == (None, None)  # everybody always voted
    # Exactly half of every history: less spread than any beta-binomial.
    even = np.array([4, 4, 4, 4, 4, 4])
    assert fit_beta_binomial(even, even // 2, np.ones(6)) == (None, None)


def test_spark_prior_matches_local_fit(spark, sf001):
    got = {r["birth_decade"]: r for r in reports.fit_beta_prior(spark, sf001).collect()}
    counted = reports.bayes_smoothed_turnout(spark, sf001).where("n_eligible >= 1").collect()
    by_decade: dict = {}
    for r in counted:
        by_decade.setdefault(r["birth_decade"], []).append((r["n_eligible"], r["n_voted"]))
    assert set(got) == set(by_decade)
    for decade, pairs in by_decade.items():
        n = np.array([p[0] for p in pairs])
        x = np.array([p[1] for p in pairs])
        a, b = fit_beta_binomial(n, x, np.ones(len(n)))
        row = got[decade]
        assert row["voters"] == len(pairs)
        if a is None:
            assert row["alpha"] is None
        else:
            assert math.isclose(row["alpha"], a, rel_tol=1e-6) and math.isclose(row["beta"], b, rel_tol=1e-6)
            assert math.isclose(row["prior_mean"], a / (a + b), rel_tol=1e-9)


def test_smoothed_rates(spark, sf001):
    prior = {r["birth_decade"]: r for r in reports.fit_beta_prior(spark, sf001).collect()}
    for r in reports.bayes_smoothed_turnout(spark, sf001).collect():
        p = prior.get(r["birth_decade"])
        if p is None or p["alpha"] is None:
            assert r["smoothed_turnout"] is None
            continue
        want = (r["n_voted"] + p["alpha"]) / (r["n_eligible"] + p["alpha"] + p["beta"])
        assert math.isclose(r["smoothed_turnout"], want, rel_tol=1e-12)
        if r["n_eligible"] == 0:
            assert math.isclose(r["smoothed_turnout"], p["prior_mean"], rel_tol=1e-12)


def test_data_root_is_set():
    assert os.environ.get("TEST_DATA_DIR")
