"""Differences between deliveries and intervals of weights, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

from civicscore.operators.deliveries import compare_deliveries
from civicscore.operators.history import with_cleaned_votes
from civicscore.plans import scoring
from civicscore.plans.common import voter_spec


def plain(name, value):
    if value is None or value == "null":
        return None
    if name in ("dob", "reg_date") and re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", value):
        try:
            return dt.datetime.strptime(value, "%m/%d/%Y").date()
        except ValueError:
            return value
    return value


def test_differences_equal_sets_of_values(spark, sf0001):
    old, new = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("voter_file", "voter_roll"))
    names = [c for c in new.columns if c != "voter_id"]
    sides = []
    for df in (old, new):
        values = defaultdict(lambda: [set() for _ in names])
        for r in df.select("voter_id", *names).collect():
            for i, c in enumerate(names):
                values[r.voter_id][i].add(plain(c, r[c]))
        sides.append(values)
    expected = {}
    for voter in sides[0].keys() | sides[1].keys():
        if voter not in sides[0] or voter not in sides[1]:
            expected[voter] = ("removed" if voter in sides[0] else "added", None)
        elif changed := [c for c, a, b in zip(names, sides[0][voter], sides[1][voter]) if a != b]:
            expected[voter] = ("changed", changed)
    got = {r.voter_id: (r.change, r.changed_columns) for r in scoring.compare_deliveries(spark, sf0001).collect()}
    assert got == expected
    assert compare_deliveries(old, old.union(old), voter_spec(spark, sf0001)).count() == 0


def test_intervals_lie_near_those_of_the_normal_distribution(spark, sf001):
    spec = voter_spec(spark, sf001)
    roll = spark.read.parquet(sf001 + "/voter_roll.parquet").where("party in ('DEM', 'REP', 'UNA')")
    rows = with_cleaned_votes(roll, spec).collect()
    got = {r.election: r for r in scoring.election_weight_intervals(spark, sf001).collect()}
    assert got.keys() == {e.code for e in spec.elections}
    for e in spec.elections:
        precincts = defaultdict(lambda: [0, 0])
        for r in rows:
            if r[e.cleaned] is not None:
                precincts[r.precinct][0] += 1
                precincts[r.precinct][1] += r[e.cleaned]
        n, v = (sum(p[k] for p in precincts.values()) for k in (0, 1))
        weight, row = 1 - v / n, got[e.code]
        assert (row.eligible, round(row.weight, 9)) == (n, round(weight, 9))
        assert 0 <= row.low <= row.high <= 1
        s = math.sqrt(sum((b - (1 - weight) * a) ** 2 for a, b in precincts.values())) / n
        assert abs(row.low - (weight - 1.96 * s)) <= 0.4 * s and abs(row.high - (weight + 1.96 * s)) <= 0.4 * s
