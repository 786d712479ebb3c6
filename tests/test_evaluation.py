"""Backtest, calibrated forecasts and time to first vote against direct calculations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from civicscore.operators import evaluation
from civicscore.plans import reports
from civicscore.plans.common import score_distinct, voter_file, voter_spec


def parsed(spec, text):
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y").date() if text and len(text) <= 10 else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    spec = voter_spec(spark, sf0001)
    return spec, score_distinct(voter_file(spark, sf0001), spec, keep_min=("precinct",)).collect()


def test_backtest_equals_a_count_over_all_pairs(spark, sf0001, scored):
    spec, rows = scored
    expected = {}
    for t in spec.elections[1:]:
        taken, tops = [], defaultdict(float)
        for r in rows:
            reg = parsed(spec, r.reg_date)
            if reg and (reg <= t.date or r.effective_reg_date < t.date):
                past = sum(r[e.weighted] or 0.0 for e in spec.elections if e.date < t.date)
                taken.append((r.effective_reg_date, past, r[t.cleaned]))
                tops[r.effective_reg_date] = max(tops[r.effective_reg_date], past)
        score = {v: [round(p / tops[c], 9) if tops[c] else 0.0 for c, p, w in taken if w == v] for v in (0, 1)}
        won = sum((a > b) + (a == b) / 2 for a in score[1] for b in score[0])
        mean = lambda x: sum(x) / len(x) if x else None
        auc = won / len(score[0]) / len(score[1]) if score[0] and score[1] else None
        expected[t.code] = (len(taken), len(score[1]), mean(score[1]), mean(score[0]), auc)
    got = {r.election: tuple(r)[1:] for r in reports.backtest_scores(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for code, row in expected.items():
        assert got[code] == pytest.approx(row, rel=1e-9), code


def pooled(points):
    """Pool adjacent violators: (score, mean, weight) in order of score; the fitted value of each score."""
    blocks = []
    for s, y, w in points:
        blocks.append([y, w, [s]])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            y2, w2, s2 = blocks.pop()
            y1, w1, s1 = blocks.pop()
            blocks.append([(y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2, s1 + s2])
    return [(s, y) for y, _, ss in blocks for s in ss]


def interpolated(curve, s):
    if s <= curve[0][0]:
        return curve[0][1]
    for (a, p), (b, q) in zip(curve, curve[1:]):
        if s <= b:
            return p + (q - p) * (s - a) / (b - a)
    return curve[-1][1]


def test_forecast_equals_pooled_adjacent_violators(spark, sf0001, scored):
    _, rows = scored
    voted = {r.voter_id: r.voted for r in spark.read.parquet(sf0001 + "/turnout_labels.parquet").collect()}
    seen = defaultdict(list)
    for r in rows:
        if r.voter_id in voted:
            seen[None if r.normalized_turnout is None else round(r.normalized_turnout, 6)].append(voted[r.voter_id])
    missing = seen.pop(None, None) or [v for vs in seen.values() for v in vs]
    curve = pooled([(s, sum(v) / len(v), len(v)) for s, v in sorted(seen.items())])
    expected = defaultdict(lambda: [0, 0.0])
    for r in rows:
        s = r.normalized_turnout
        expected[r.precinct][0] += 1
        expected[r.precinct][1] += sum(missing) / len(missing) if s is None else interpolated(curve, round(s, 6))
    got = {r.precinct: [r.voters, r.expected_votes] for r in reports.forecast_precinct_turnout(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for precinct, row in expected.items():
        assert got[precinct] == pytest.approx(row, rel=1e-9), precinct


def test_chances_without_scored_or_labeled_voters(spark):
    scored = spark.createDataFrame([(1, 0.5), (2, None), (3, 0.2)], "voter_id long, normalized_turnout double")
    chances = lambda labels: {
        r.voter_id: r.p_vote for r in evaluation.with_vote_probability(scored, spark.createDataFrame(labels, "voter_id long, voted int")).collect()
    }
    assert chances([(2, 1)]) == {1: 1.0, 2: 1.0, 3: 1.0}
    assert chances([(1, 1), (3, 0)]) == {1: 1.0, 2: 0.5, 3: 0.0}
    assert chances([(9, 1)]) == {1: None, 2: None, 3: None}


def test_first_votes_equal_a_direct_calculation(spark, sf0001, scored):
    spec, rows = scored
    lives = defaultdict(list)
    for r in rows:
        reg = parsed(spec, r.reg_date)
        if reg and spec.elections[0].date <= reg <= r.effective_reg_date:
            lives[reg.year].append([r[e.cleaned] for e in sorted(spec.elections) if e.date >= reg])
    expected = {}
    for year, votes in lives.items():
        share = 1.0
        for n in range(1, len(spec.elections) + 1):
            reached = [v for v in votes if len(v) >= n and 1 not in v[: n - 1]]
            if reached:
                first = sum(v[n - 1] == 1 for v in reached)
                share *= 1 - first / len(reached)
                expected[year, n] = (len(reached), first, share)
    got = {(r.reg_year, r.n): (r.at_risk, r.voted, r.share_not_voted) for r in reports.elections_to_first_vote(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-9), key
