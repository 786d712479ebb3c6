"""County percent ranks against a brute-force count, with counties spread over many slices."""

from __future__ import annotations

import math
import random

import pytest

from civicscore.operators import reports


def _rows():
    rng = random.Random(7)
    rows = []
    vid = 0
    # A hot county holding most rows, with many ties and some null scores.
    for _ in range(3000):
        vid += 1
        score = None if rng.random() < 0.05 else rng.choice([0.0, 1.0, round(rng.random(), 3)])
        rows.append((vid, "001", score))
    for county, n in (("002", 40), ("003", 5)):
        for _ in range(n):
            vid += 1
            rows.append((vid, county, round(rng.random(), 2)))
    # A county with one scored row, one with no scored row, and repeats of one score.
    rows += [(vid + 1, "004", 0.5), (vid + 2, "005", None), (vid + 3, "005", None)]
    rows += [(vid + 4 + i, "006", 0.25) for i in range(4)]
    return rows


def _brute(rows):
    out = {}
    for vid, county, score in rows:
        if score is None:
            out[vid] = None
            continue
        peers = [s for _, c, s in rows if c == county and s is not None]
        n = len(peers)
        out[vid] = 0.0 if n == 1 else sum(1 for s in peers if s < score) / (n - 1)
    return out


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_ranks_match_a_brute_force_count(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "voter_id bigint, county_code string, normalized_turnout double")
    got = {
        r["voter_id"]: r["county_percent_rank"]
        for r in reports.score_rank_within_county(df, "county_code", partitions=partitions).collect()
    }
    want = _brute(rows)
    assert set(got) == set(want)
    for vid, w in want.items():
        if w is None:
            assert got[vid] is None
        else:
            assert math.isclose(got[vid], w, rel_tol=1e-12, abs_tol=1e-12), vid


@pytest.mark.parametrize("common", [1, 10**6])
def test_ranks_do_not_depend_on_which_scores_are_common(spark, monkeypatch, common):
    monkeypatch.setattr(reports, "MAX_COMMON_SCORES", common)
    test_ranks_match_a_brute_force_count(spark, 3)


def test_hot_county_spans_several_slices(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "voter_id bigint, county_code string, normalized_turnout double")
    values = df.where("normalized_turnout is not null").select("county_code", "normalized_turnout").distinct()
    ranged = values.repartitionByRange(16, "county_code", "normalized_turnout")
    slices = ranged.where("county_code = '001'").selectExpr("spark_partition_id() as p").distinct().count()
    assert slices > 1


def test_windows_over_values_are_per_slice(spark):
    df = spark.createDataFrame(_rows(), "voter_id bigint, county_code string, normalized_turnout double")
    ranked = reports.score_rank_within_county(df, "county_code", partitions=4)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    over_values = [line for line in plan.splitlines() if "Window [" in line and "sum(__c#" in line]
    assert over_values
    # Only the small table of slice totals may be windowed by county alone.
    assert all("windowspecdefinition(__slice" in line for line in over_values)
