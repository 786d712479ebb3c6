"""Column expressions shared by the operators: date parsing, missing values, vote codes."""

from civicscore.functions.dates import parse_text_date, year_of_birth_expr
from civicscore.functions.votes import is_missing, is_voted, present

__all__ = ["is_missing", "is_voted", "parse_text_date", "present", "year_of_birth_expr"]
