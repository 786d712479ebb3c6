"""Parsing of dates written as text in voter files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicscore.functions.votes import is_missing


def parse_text_date(text: Column, date_format: str, shape: str | None) -> Column:
    """Parse date text, giving null for anything malformed.

    ``shape`` is a regular expression the whole text must match first; Spark's
    parser alone accepts extra leading zeros such as ``001/2/2003``. Impossible
    days such as ``2/30/2004`` parse to null.
    """
    parsed = F.try_to_date(text.cast("string"), date_format)
    if shape is None:
        return parsed
    return F.when(text.cast("string").rlike(shape), parsed)


def year_of_birth_expr(
    dob: Column,
    date_format: str,
    shape: str | None,
    default_year: int,
    strict: bool = True,
    missing_text: str = "null",
) -> Column:
    """Year of the birth date; ``default_year`` when it is missing.

    With ``strict``, a present birth date that does not parse fails the job when the
    column is evaluated, naming the offending text.
    """
    year = F.year(parse_text_date(dob, date_format, shape))
    if strict:
        year = F.coalesce(
            year,
            F.raise_error(F.concat(F.lit("unparseable birth date: "), dob.cast("string"))).cast("int"),
        )
    return F.when(is_missing(dob, missing_text), F.lit(default_year)).otherwise(year).cast("int")


def date_literal(value: _dt.date) -> Column:
    return F.lit(value).cast("date")
