"""Edge and error cases of scoring on the hand-checked voter file."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from civicscore.operators import prepare, scoring
from civicscore.spec import Election, VoterSpec
from tests import fixtures as fx


def _scores(spark, spec, rows=fx.ROWS, columns=fx.COLUMNS):
    scored = scoring.score_voters(prepare.prepare_voters(fx.frame(spark, rows, columns), spec), spec)
    return {r["voter_id"]: r for r in scored.collect()}


def test_missing_column_is_named(spark):
    columns = [c for c in fx.COLUMNS if c != "p14"]
    rows = [tuple(v for c, v in zip(fx.COLUMNS, r) if c != "p14") for r in fx.ROWS]
    with pytest.raises(KeyError, match="p14"):
        prepare.prepare_voters(fx.frame(spark, rows, columns), fx.spec())


def test_no_party_filter_scores_everyone(spark):
    for parties in (None, ()):
        assert len(_scores(spark, fx.spec(parties=parties))) == 12


def test_unknown_party_keeps_nothing(spark):
    with pytest.raises(ValueError, match="X"):
        prepare.prepare_voters(fx.frame(spark), fx.spec(parties=("X",)))


def test_repeated_row_is_rejected_even_if_it_differs_elsewhere(spark):
    first = fx.ROWS[0]
    changed = first[:-1] + ("999",)  # differs only in a column outside scoring
    with pytest.raises(RuntimeError, match="repeats"):
        prepare.prepare_voters(fx.frame(spark, fx.ROWS + [changed]), fx.spec())


def test_repeated_filtered_row_passes(spark):
    assert len(_scores(spark, fx.spec(), fx.ROWS + [fx.ROWS[10]])) == 10


def test_same_id_with_other_birth_date_passes_and_is_reported(spark):
    other = ("1",) + fx.ROWS[0][1:2] + ("01/01/1951",) + fx.ROWS[0][3:]
    rows = fx.ROWS + [other]
    spec = fx.spec()
    assert scoring.score_voters(prepare.prepare_voters(fx.frame(spark, rows), spec), spec).count() == 11
    kept = prepare.filter_parties(fx.frame(spark, rows), fx.spec())
    ids = prepare.find_duplicate_voter_ids(kept, fx.spec()).collect()
    assert [(r["voter_id"], r["n_rows"], r["n_distinct_rows"]) for r in ids] == [("1", 2, 1 + 1)]


def test_bad_birth_date_raises_unless_lenient(spark):
    rows = [r if r[0] != "2" else r[:2] + ("bad",) + r[3:] for r in fx.ROWS]
    prepared = prepare.prepare_voters(fx.frame(spark, rows), fx.spec())
    with pytest.raises((PySparkException, Py4JJavaError), match="unparseable birth date"):
        prepared.collect()
    lenient = prepare.prepare_voters(fx.frame(spark, rows), fx.spec(strict_dob=False))
    assert {r["voter_id"]: r["year_of_birth"] for r in lenient.collect()}["2"] is None


def test_missing_registration_read_as_as_of(spark):
    rows = _scores(spark, fx.spec(missing_reg="as_of"))
    assert tuple(rows["8"][e.cleaned] for e in fx.ELECTIONS) == (1, 0, 0, 1)
    assert tuple(rows["9"][e.cleaned] for e in fx.ELECTIONS) == (None,) * 4


def test_election_nobody_was_eligible_for_adds_nothing(spark):
    base = _scores(spark, fx.spec())
    early = Election(dt.date(1990, 1, 1), "e90")
    columns = fx.COLUMNS + ["e90"]
    rows = [r + (None,) for r in fx.ROWS]
    spec = fx.spec(elections=fx.ELECTIONS + (early,))
    got = _scores(spark, spec, rows, columns)
    weights = {
        r["election"]: r["weight"]
        for r in scoring.election_weights(
            scoring.with_cleaned_votes(prepare.prepare_voters(fx.frame(spark, rows, columns), spec), spec), spec
        ).collect()
    }
    assert weights["e90"] is None
    for vid, r in base.items():
        assert math.isclose(got[vid]["weighted_turnout"], r["weighted_turnout"], abs_tol=1e-12)


def test_zero_turnout_election_keeps_normalized_scores(spark):
    base = _scores(spark, fx.spec())
    late = Election(dt.date(2016, 12, 1), "s16")
    columns = fx.COLUMNS + ["s16"]
    rows = [r + (None,) for r in fx.ROWS]
    got = _scores(spark, fx.spec(elections=fx.ELECTIONS + (late,)), rows, columns)
    for vid, r in base.items():
        a, b = got[vid]["normalized_turnout"], r["normalized_turnout"]
        assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-12), vid


def test_awkward_election_names(spark):
    renamed = {"g12": "a_cleaned_b", "p14": "gen.2012", "g14": "pri 2014", "g16": "g16"}
    elections = tuple(Election(e.date, renamed[e.code]) for e in fx.ELECTIONS)
    columns = [renamed.get(c, c) for c in fx.COLUMNS]
    got = _scores(spark, fx.spec(elections=elections), fx.ROWS, columns)
    base = _scores(spark, fx.spec())
    for vid, r in base.items():
        assert got[vid]["weighted_turnout"] == r["weighted_turnout"]


def test_colliding_names_are_refused():
    with pytest.raises(ValueError):
        VoterSpec(elections=(Election(dt.date(2012, 1, 1), "a"), Election(dt.date(2013, 1, 1), "a_cleaned")))


def test_two_digit_year_pattern_is_refused():
    with pytest.raises(ValueError, match="four-digit"):
        fx.spec(date_format="M/d/yy")


def test_integer_cells_match_as_text(spark):
    rows = [r[:4] + tuple({"Y": "1", "A": "1", "N": "0"}.get(v, v) if v else v for v in r[4:8]) + r[8:] for r in fx.ROWS]
    got = _scores(spark, fx.spec(voted_values=[1]), rows)
    base = _scores(spark, fx.spec())
    for vid, r in base.items():
        assert got[vid]["weighted_turnout"] == r["weighted_turnout"]


def test_score_laws(spark):
    rows = _scores(spark, fx.spec())
    by_cohort = {}
    for r in rows.values():
        s = r["normalized_turnout"]
        assert s is None or 0.0 <= s <= 1.0
        by_cohort.setdefault(r["effective_reg_date"], []).append(r)
    for members in by_cohort.values():
        if max(m["weighted_turnout"] for m in members) > 0:
            assert any(m["normalized_turnout"] == 1.0 for m in members)


def test_row_order_and_partitioning_do_not_matter(spark):
    spec = fx.spec()
    base = sorted(scoring.score_voters(prepare.prepare_voters(fx.frame(spark), spec), spec).collect())
    shuffled = fx.frame(spark, list(reversed(fx.ROWS))).repartition(5)
    got = sorted(scoring.score_voters(prepare.prepare_voters(shuffled, spec), spec).collect())
    assert got == base
