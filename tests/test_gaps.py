"""Scores after missing history is taken from the ballot-record feed."""

from __future__ import annotations

import pytest

from civicscore.operators.feed import build_history_from_feed, fill_history_gaps
from civicscore.plans import feed as plans
from civicscore.plans import scoring
from civicscore.plans.common import VOTER_ROLL, voter_spec
from civicscore.sources.tables import read_table


def test_only_missing_cells_are_filled(spark, sf0001):
    spec = voter_spec(spark, sf0001)
    codes = list(spec.election_codes)
    history = {r.voter_id: r for r in build_history_from_feed(plans.vote_history(spark, sf0001), spec).collect()}
    roll = read_table(spark, sf0001, VOTER_ROLL)
    filled = fill_history_gaps(roll, build_history_from_feed(plans.vote_history(spark, sf0001), spec), spec)
    got = {r.voter_id: r for r in filled.collect()}
    total = 0
    for row in roll.collect():
        found = history.get(row.voter_id)
        cells = [(found[c] if found else None) if row[c] in (None, "null") else row[c] for c in codes]
        assert [got[row.voter_id][c] for c in codes] == cells
        n = sum(row[c] in (None, "null") and cell is not None for c, cell in zip(codes, cells))
        assert got[row.voter_id].filled_cells == n
        total += n
    assert len(got) == roll.count() and total > 0


def test_empty_feed_leaves_the_scores_as_they_are(spark, sf0001, monkeypatch, tmp_path):
    plain = {r.voter_id: r for r in scoring.score_voter_file(spark, sf0001, str(tmp_path / "plain")).collect()}
    full = plans.vote_history(spark, sf0001)
    monkeypatch.setattr(plans, "vote_history", lambda *_: full.limit(0))
    rows = plans.score_with_filled_gaps(spark, sf0001, str(tmp_path / "filled")).collect()
    assert len(rows) == len(plain)
    for r in rows:
        assert r.filled_cells == 0 and r.effective_reg_date == plain[r.voter_id].effective_reg_date
        assert r.weighted_turnout == pytest.approx(plain[r.voter_id].weighted_turnout)
        assert r.normalized_turnout == pytest.approx(plain[r.voter_id].normalized_turnout)


def test_repeated_records_and_their_order_do_not_matter(spark, sf0001, monkeypatch, tmp_path):
    once = {r.voter_id: tuple(r) for r in plans.score_with_filled_gaps(spark, sf0001, str(tmp_path / "once")).collect()}
    full = plans.vote_history(spark, sf0001)
    monkeypatch.setattr(plans, "vote_history", lambda *_: full.union(full).orderBy("recorded_at", ascending=False))
    twice = {r.voter_id: tuple(r) for r in plans.score_with_filled_gaps(spark, sf0001, str(tmp_path / "twice")).collect()}
    assert once.keys() == twice.keys()
    assert all(once[k] == pytest.approx(twice[k]) for k in once)
