"""Scores of the hand-checked voter file, column by column."""

from __future__ import annotations

import math

from civicscore.operators import history, impute, prepare, scoring
from tests import fixtures as fx


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


def test_weights(spark):
    spec = fx.spec()
    prepared = prepare.prepare_voters(fx.frame(spark), spec)
    weights = {r["election"]: r for r in scoring.election_weights(history.with_cleaned_votes(prepared, spec), spec).collect()}
    assert [(weights[e.code]["eligible"], weights[e.code]["voted"]) for e in fx.ELECTIONS] == [
        (5, 3), (6, 1), (7, 3), (8, 6)
    ]
    assert _close(weights["g12"]["weight"], 2 / 5)
    assert _close(weights["p14"]["weight"], 5 / 6)
    assert _close(weights["g14"]["weight"], 4 / 7)
    assert _close(weights["g16"]["weight"], 1 / 4)


def test_scores_and_imputation(spark):
    spec = fx.spec()
    prepared = prepare.prepare_voters(fx.frame(spark), spec)
    scored = scoring.score_voters(prepared, spec)
    rows = {r["voter_id"]: r for r in impute.impute_recent_registrants(scored, spec).collect()}
    assert set(rows) == set(fx.EXPECTED)
    for vid, (yob, eff, cleaned, wt, norm, n, imputed) in fx.EXPECTED.items():
        r = rows[vid]
        assert r["year_of_birth"] == yob, vid
        assert r["effective_reg_date"] == eff, vid
        assert tuple(r[e.cleaned] for e in fx.ELECTIONS) == cleaned, vid
        assert _close(r["weighted_turnout"], wt), vid
        assert _close(r["normalized_turnout"], norm), vid
        assert r["n_eligible"] == n, vid
        assert _close(r["imputed_turnout"], imputed), vid


def test_output_columns_and_types(spark):
    spec = fx.spec()
    scored = scoring.score_voters(prepare.prepare_voters(fx.frame(spark), spec), spec)
    types = dict(scored.dtypes)
    assert scored.columns[:6] == ["voter_id", "party", "dob", "reg_date", "year_of_birth", "effective_reg_date"]
    assert scored.columns[-2:] == ["weighted_turnout", "normalized_turnout"]
    assert types["year_of_birth"] == "int" and types["effective_reg_date"] == "date"
    assert all(types[c] == "int" for c in spec.cleaned_columns)
    assert all(types[c] == "double" for c in spec.weighted_columns)
    assert types["weighted_turnout"] == "double"


def test_scoring_is_repeatable(spark):
    spec = fx.spec()
    prepared = prepare.prepare_voters(fx.frame(spark), spec)
    first = sorted(scoring.score_voters(prepared, spec).collect())
    second = sorted(scoring.score_voters(prepared, spec).collect())
    assert first == second
