"""Monthly score drift against a full rescore of the table as it stood at each month's end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicscore.operators.drift import score_drift_by_month
from civicscore.operators.registrations import apply_registration_changes
from civicscore.plans import registrations as plans
from civicscore.plans.common import score_distinct, voter_file, voter_spec
from tests.fixtures import frame, spec

CHANGES = "change_id string, voter_id string, change_type string, changed_at timestamp, party string, dob string, reg_date string"


def rescored(voters, changes, spec, month):
    """Cohorts after scoring the table that the changes before the end of ``month`` give."""
    end = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    columns = [c for c in ("party", "dob", "reg_date", "county_code", "precinct", "status", "res_address") if c in changes.columns]
    table = apply_registration_changes(voters, changes.where(F.col("changed_at") < F.lit(str(end)).cast("timestamp")), columns)
    cohorts = score_distinct(table, spec).groupBy("effective_reg_date")
    return {
        (month, r[0]): tuple(r)[1:]
        for r in cohorts.agg(F.count("*"), F.max("weighted_turnout"), F.avg("normalized_turnout")).collect()
    }


def check(got, expected):
    assert got.keys() == expected.keys()
    for k, row in expected.items():
        assert (got[k][-1] is None) == (row[-1] is None), k
        assert [v or 0 for v in got[k]] == pytest.approx([v or 0 for v in row], rel=1e-9), k


def test_months_equal_full_rescores(spark, sf0001):
    spec = voter_spec(spark, sf0001)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in plans.score_drift_by_month(spark, sf0001).collect()}
    months = sorted({m for m, _ in got})
    changes = plans.registration_changes(spark, sf0001)
    for month in (months[0], months[len(months) // 2], months[-1]):
        check({k: v for k, v in got.items() if k[0] == month}, rescored(voter_file(spark, sf0001), changes, spec, month))


def test_removals_returns_and_quiet_months(spark):
    """Made-up changes: the voter with a cohort's maximum goes, comes back, switches party and returns to it."""
    at = lambda month, day, hour=12: dt.datetime(2017, month, day, hour)
    rows = [
        ("a", "1", "UPDATE", at(1, 31, 23), "G", None, None),  # leaves the kept parties on the month's last evening
        ("b", "1", "UPDATE", at(2, 1, 0), "D", None, None),  # back at the very start of the next month
        ("c", "4", "REMOVE", at(2, 10), None, None, None),
        ("c", "4", "REMOVE", at(2, 10), None, None, None),  # the same change twice
        ("d", "4", "NEW", at(5, 2), "R", "1/1/1990", "5/2/2017"),  # back without history after two quiet months
        ("e", "11", "UPDATE", at(5, 3), "R", None, None),
        ("f", "11", "UPDATE", at(5, 4), "G", None, None),  # kept for one day only
        ("g", "2", "UPDATE", at(6, 1), "D", None, None),
        ("h", "2", "UPDATE", at(7, 1), "R", None, None),  # an earlier row returns
        ("i", "99", "UPDATE", at(7, 1), "R", None, None),  # never registered
    ]
    s = spec()
    voters = frame(spark).drop("county_code")
    voters = voters.unionByName(voters.where("voter_id = '2'"))  # a repeated row
    changes = spark.createDataFrame(rows, CHANGES)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in score_drift_by_month(voters, changes, s).collect()}
    expected = {}
    for month in range(1, 8):
        expected |= rescored(voters, changes, s, dt.date(2017, month, 1))
    check(got, expected)
    assert score_drift_by_month(voters, changes.limit(0), s).collect() == []
