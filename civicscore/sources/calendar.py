"""The election calendar: which voter-file columns are elections, and when they were held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicscore.spec import VoterSpec, spec_from_calendar


def read_election_calendar(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("election_code", "election_date")


def load_calendar(calendar: DataFrame, **options) -> VoterSpec:
    """Turn the calendar table into a :class:`VoterSpec`.

    The calendar is configuration: its rows become column names and date literals
    of the plan, so they are brought to the driver. It has one row per election column
    of the voter file, so it is never longer than that file is wide.
    """
    rows = calendar.select("election_code", "election_date").collect()
    bad = [r for r in rows if r["election_code"] is None or r["election_date"] is None]
    if bad:
        raise ValueError(f"calendar rows without code or date: {bad}")
    return spec_from_calendar([(r["election_code"], r["election_date"]) for r in rows], **options)
