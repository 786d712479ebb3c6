"""Preparing the voter roll of a data directory: every kept row once, unchanged, with its year of birth."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from civicscore.plans import scoring


def test_every_kept_row_is_prepared(spark, sf0001):
    kept = [r.asDict() for r in spark.read.parquet(sf0001 + "/voter_roll.parquet").collect() if r.party in ("DEM", "REP", "UNA")]
    got = {r.voter_id: r.asDict() for r in scoring.prepare_voters(spark, sf0001).collect()}
    assert len(got) == len(kept) > 0
    for row in kept:
        prepared = got[row["voter_id"]]
        year = prepared.pop("year_of_birth")
        assert year == (2005 if row["dob"] in (None, "null") else int(row["dob"].split("/")[2]))
        assert prepared == {c: row[c] for c in prepared}


def test_repeats_and_unreadable_birth_dates_fail(spark, sf0001, tmp_path):
    roll = spark.read.parquet(sf0001 + "/voter_roll.parquet")
    first = roll.where("party = 'DEM'").limit(1)
    # Both faults are made up for the test.
    for name, rows, error in (
        ("repeated", roll.union(first), "repeats rows"),
        ("unreadable", roll.union(first.withColumn("voter_id", -F.col("voter_id")).withColumn("dob", F.lit("31/31/1980"))), "unparseable birth date"),
    ):
        folder = tmp_path / name
        rows.write.parquet(f"{folder}/voter_roll.parquet")
        shutil.copy(sf0001 + "/election_calendar.parquet", folder)
        with pytest.raises(Exception, match=error):
            scoring.prepare_voters(spark, str(folder))
