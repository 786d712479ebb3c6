"""Properties of scoring on random small voter files (all rows are generated)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicscore.operators import prepare, scoring
from civicscore.spec import Election, VoterSpec

ELECTIONS = (
    Election(dt.date(2010, 11, 2), "g10"),
    Election(dt.date(2012, 3, 6), "p12"),
    Election(dt.date(2012, 11, 6), "g12"),
    Election(dt.date(2014, 11, 4), "g14"),
)
SPEC = VoterSpec(elections=ELECTIONS, parties=None, as_of=dt.date(2015, 1, 1))
CELLS = st.sampled_from([None, "null", "Y", "A", "N", "P", "y", ""])
REG = st.sampled_from([None, "null", "1/1/2000", "6/1/2011", "11/6/2012", "2/30/2004", "2013-01-01", "12/1/2014"])


def rows_strategy():
    row = st.tuples(REG, CELLS, CELLS, CELLS, CELLS)
    return st.lists(row, min_size=1, max_size=25)


def _frame(spark, rows, parts=1):
    data = [(str(i), "D", None, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "voter_id string, party string, dob string, reg_date string, "
                               "g10 string, p12 string, g12 string, g14 string")
    return df.repartition(parts) if parts > 1 else df


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy())
def test_score_laws(spark, rows):
    scored = scoring.score_voters(prepare.prepare_voters(_frame(spark, rows), SPEC, validate=False), SPEC)
    out = scored.collect()
    assert len(out) == len(rows)
    cohorts: dict = {}
    for r in out:
        s = r["normalized_turnout"]
        assert s is None or 0.0 <= s <= 1.0 + 1e-12
        assert r["weighted_turnout"] >= 0.0
        cohorts.setdefault(r["effective_reg_date"], []).append(r)
    for members in cohorts.values():
        top = max(m["weighted_turnout"] for m in members)
        if top > 0:
            assert any(m["normalized_turnout"] == 1.0 for m in members)
        else:
            assert all(m["normalized_turnout"] is None for m in members)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy())
def test_order_and_partitioning_do_not_matter(spark, rows):
    one = scoring.score_voters(prepare.prepare_voters(_frame(spark, rows), SPEC, validate=False), SPEC)
    many = scoring.score_voters(
        prepare.prepare_voters(_frame(spark, list(reversed(rows)), parts=3), SPEC, validate=False), SPEC
    )
    def key(r):
        return r["voter_id"]

    a = {key(r): (r["weighted_turnout"], r["normalized_turnout"]) for r in one.collect()}
    n = len(rows)
    b = {str(n - 1 - int(key(r))): (r["weighted_turnout"], r["normalized_turnout"]) for r in many.collect()}
    assert a == b
