"""Expressions on raw voter-file cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(cell: Column, missing_text: str = "null") -> Column:
    """True for a null cell or one holding exactly the missing marker text.

    Other text, including empty text and ``'NULL'``, is a value.
    """
    return cell.isNull() | (cell == F.lit(missing_text))


def present(cell: Column, missing_text: str = "null") -> Column:
    """Never null: true when the cell holds anything but a missing marker."""
    return cell.isNotNull() & (cell != F.lit(missing_text))


def is_voted(cell: Column, voted_values) -> Column:
    """Never null: true when the cell, read as text, equals one of the voted codes."""
    return F.coalesce(cell.cast("string").isin(list(voted_values)), F.lit(False))
