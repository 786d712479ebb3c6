"""Scores of a delimited export, of the repaired roll, and within registration years."""

import csv
import re
from collections import defaultdict

import pytest

from civicscore.plans import scoring
from civicscore.plans.common import score_distinct, short_score_columns, voter_spec
from civicscore.sources.voter_file import export_records


def plain_fields(line):
    """Fields of a line by the export's rules: unquoted empty is None, quoted empty is text."""
    out = []
    for quoted, plain in re.findall(r'(?:^|,)(?:"((?:[^"]|"")*)"|([^,]*))', line):
        start = None if plain == "" and quoted == "" else plain or quoted.replace('""', '"')
        out.append(start)
    empties = [m for m in re.findall(r'(?:^|,)("(?:[^"]|"")*"|[^,]*)', line)]
    return ["" if e == '""' else v for e, v in zip(empties, out)]


def test_export_lines_are_parsed_and_scored(spark, sf0001):
    lines = spark.read.parquet(sf0001 + "/voter_export.parquet")
    rows = lines.collect()
    header = next(csv.reader([next(r.line for r in rows if r.line_no == 1)]))
    want = sorted((tuple(plain_fields(r.line)) for r in rows if r.line_no > 1), key=str)
    records = export_records(lines)
    assert records.columns == header
    assert sorted(map(tuple, records.collect()), key=str) == want
    assert any("" in r for r in want) and any(None in r for r in want)
    spec = voter_spec(spark, sf0001)
    made = spark.createDataFrame(want, ", ".join(f"{c} string" for c in header))
    scores = lambda df: sorted(map(str, df.collect()))
    assert scores(scoring.score_from_csv_export(spark, sf0001)) == scores(score_distinct(made, spec).select(*short_score_columns(spec)))


def test_roll_without_repeats_is_scored(spark, sf0001):
    scored = scoring.score_voter_file(spark, sf0001)
    kept = spark.read.parquet(sf0001 + "/voter_roll.parquet").where("party in ('DEM', 'REP', 'UNA')")
    assert scored.count() == kept.count() > 0


def test_scores_within_registration_years(spark, sf0001):
    years = defaultdict(list)
    for r in scoring.score_by_registration_year(spark, sf0001).collect():
        years[r.reg_year].append(r)
    assert all(r.normalized_turnout is None for r in years.pop(None))
    for rows in years.values():
        top = max(r.weighted_turnout for r in rows)
        assert all(r.normalized_turnout == (r.weighted_turnout / top if top else None) for r in rows)


def test_files_may_differ_in_columns_that_are_not_needed(spark):
    # Made-up lines of two files.
    files = {"a": ["id,extra,party", '1,"x,y",DEM'], "b": ["party,id", "REP,2", ',""']}
    lines = [(f, i + 1, line) for f, text in files.items() for i, line in enumerate(text)]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = export_records(frame, ("id", "party"))
    assert got.columns == ["id", "party"]
    assert sorted(map(tuple, got.collect())) == [("", None), ("1", "DEM"), ("2", "REP")]
    with pytest.raises(KeyError, match="b lacks .*: extra"):
        export_records(frame, ("id", "extra"))
