"""Readers for the voter file, the election calendar and the feeds stored beside them."""

from civicscore.sources.calendar import load_calendar, read_election_calendar
from civicscore.sources.tables import read_table, table_path
from civicscore.sources.voter_file import check_voter_columns, read_voter_file, select_voter_columns

__all__ = [
    "check_voter_columns",
    "load_calendar",
    "read_election_calendar",
    "read_table",
    "read_voter_file",
    "select_voter_columns",
    "table_path",
]
