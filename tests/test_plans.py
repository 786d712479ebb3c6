"""Plan shape: scoring stays in the JVM, needs no window, and its scans do not grow with elections."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

from civicscore.operators import prepare, scoring
from civicscore.plans.common import score_distinct, voter_file, voter_spec
from civicscore.spec import Election, VoterSpec


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _wide_file(spark, n_elections: int, path: str):
    elections = tuple(Election(dt.date(1990 + i // 2, 11 if i % 2 else 5, 1), f"e{i:03d}") for i in range(n_elections))
    cols = ["voter_id", "party", "dob", "reg_date"] + [e.code for e in elections]
    rows = [
        (str(v), "D" if v % 3 else "R", "1/1/1970", "1/1/1990", *[("Y" if (v + i) % 4 else "N") for i in range(n_elections)])
        for v in range(50)
    ]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), VoterSpec(elections=elections, parties=("D", "R"))


def test_scoring_plan_has_no_python_and_no_window(spark, scratch_dir):
    df, spec = _wide_file(spark, 10, scratch_dir + "/wide10")
    plan = _plan(scoring.score_voters(prepare.prepare_voters(df, spec, validate=False), spec))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "BroadcastExchange" in plan


def test_scans_do_not_grow_with_elections(spark, scratch_dir):
    counts = []
    for e in (5, 40):
        df, spec = _wide_file(spark, e, f"{scratch_dir}/wide{e}")
        plan = _plan(scoring.score_voters(prepare.prepare_voters(df, spec, validate=False), spec))
        counts.append(plan.count("Scan parquet"))
    assert counts[0] == counts[1]


def test_party_filter_reaches_the_scan(spark, scratch_dir):
    df, spec = _wide_file(spark, 4, scratch_dir + "/wide4")
    plan = _plan(prepare.filter_parties(df, spec).select("voter_id"))
    assert "PushedFilters" in plan and "In(party" in plan
    assert "ReadSchema: struct<voter_id:string,party:string>" in plan


def test_many_elections_score_correctly(spark, scratch_dir):
    df, spec = _wide_file(spark, 120, scratch_dir + "/wide120")
    scored = scoring.score_voters(prepare.prepare_voters(df, spec, validate=False), spec).collect()
    assert len(scored) == 50
    assert all(r["normalized_turnout"] is None or 0 <= r["normalized_turnout"] <= 1 for r in scored)


def test_scoring_reads_cleaned_votes_written_once(spark, sf0001):
    spec = voter_spec(spark, sf0001)
    plan = score_distinct(voter_file(spark, sf0001), spec)._jdf.queryExecution().optimizedPlan().toString()
    for election in spec.elections:
        assert f"{election.cleaned}#" in plan
        assert f"{election.code}#" not in plan  # raw cells are read only while the votes are cleaned
