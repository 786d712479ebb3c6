"""Run configuration for turnout scoring.

A :class:`VoterSpec` names the voter file's role columns, the election calendar,
the vote codes and party list, the date pattern and the ``as_of`` date that stands
in for "today". It is validated once, when it is built, so that a bad configuration
fails before any Spark job starts.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, replace

# Column names added by the scoring operators.
YEAR_OF_BIRTH = "year_of_birth"
EFFECTIVE_REG_DATE = "effective_reg_date"
ELIGIBILITY_DATE = "eligibility_date"
WEIGHTED_TURNOUT = "weighted_turnout"
NORMALIZED_TURNOUT = "normalized_turnout"
N_ELIGIBLE = "n_eligible"
IMPUTED_TURNOUT = "imputed_turnout"

CLEANED_SUFFIX = "_cleaned"
WEIGHTED_SUFFIX = "_weighted"

# Pattern of the calendar's election_date text.
CALENDAR_DATE_FORMAT = "%m-%d-%Y"

MISSING_REG_CHOICES = ("exclude", "as_of")


@dataclass(frozen=True, order=True)
class Election:
    """One election of the calendar: the voter-file column that holds it and its day."""

    date: _dt.date
    code: str

    @property
    def cleaned(self) -> str:
        return self.code + CLEANED_SUFFIX

    @property
    def weighted(self) -> str:
        return self.code + WEIGHTED_SUFFIX


def parse_calendar_date(text: str) -> _dt.date:
    """Parse a calendar date written ``MM-dd-yyyy``."""
    return _dt.datetime.strptime(text.strip(), CALENDAR_DATE_FORMAT).date()


def _check_date_pattern(pattern: str) -> None:
    # A two-digit year would read 80 as 2080; refuse it rather than guess a century.
    years = re.findall(r"y+", pattern)
    if not years or any(len(y) < 4 for y in years):
        raise ValueError(f"date pattern {pattern!r} must carry a four-digit year (yyyy)")


@dataclass(frozen=True)
class VoterSpec:
    """Everything a scoring run needs besides the data.

    ``elections`` may be given in any order; they are kept oldest first, which is the
    order every per-voter operator walks the history in. ``parties`` of ``None`` or an
    empty tuple means no party filter. ``missing_reg`` says what a null or ``'null'``
    registration date means: ``"exclude"`` makes the voter ineligible everywhere,
    ``"as_of"`` reads it as the ``as_of`` date.
    """

    elections: tuple[Election, ...]
    id_col: str = "voter_id"
    party_col: str = "party"
    dob_col: str = "dob"
    reg_col: str = "reg_date"
    voted_values: tuple[str, ...] = ("Y", "A")
    parties: tuple[str, ...] | None = ("DEM", "REP", "UNA")
    date_format: str = "M/d/yyyy"
    date_shape: str = r"^\d{1,2}/\d{1,2}/\d{4}$"
    as_of: _dt.date = _dt.date(2023, 1, 1)
    missing_reg: str = "exclude"
    num_valid: int = 6
    strict_dob: bool = True
    missing_text: str = "null"

    def __post_init__(self) -> None:
        elections = tuple(sorted(self.elections))
        if not elections:
            raise ValueError("the election calendar is empty")
        codes = [e.code for e in elections]
        if len(set(codes)) != len(codes):
            raise ValueError(f"election codes repeat: {codes}")
        for e in elections:
            if not isinstance(e.date, _dt.date):
                raise TypeError(f"election {e.code!r} has no date")
        roles = self.role_columns
        if len(set(roles)) != len(roles):
            raise ValueError(f"role columns must differ: {roles}")
        clash = set(roles) & set(codes)
        if clash:
            raise ValueError(f"columns used both as role and election: {sorted(clash)}")
        derived = {e.cleaned for e in elections} | {e.weighted for e in elections}
        taken = derived & (set(codes) | set(roles))
        if taken:
            raise ValueError(f"election names collide with derived columns: {sorted(taken)}")
        for name in ("voted_values", "parties"):
            values = getattr(self, name)
            if isinstance(values, str):
                raise TypeError(f"{name} must be a list, not the text {values!r}")
            if values is not None and any(v is None for v in values):
                raise ValueError(f"{name} has a null entry")
        if not self.voted_values:
            raise ValueError("voted_values must name at least one vote code")
        if self.missing_reg not in MISSING_REG_CHOICES:
            raise ValueError(f"missing_reg must be one of {MISSING_REG_CHOICES}")
        if self.num_valid < 1:
            raise ValueError("num_valid must be positive")
        _check_date_pattern(self.date_format)
        object.__setattr__(self, "elections", elections)
        object.__setattr__(self, "voted_values", tuple(str(v) for v in self.voted_values))
        if self.parties is not None:
            object.__setattr__(self, "parties", tuple(self.parties))

    # Convenience views -------------------------------------------------------------
    @property
    def role_columns(self) -> tuple[str, str, str, str]:
        return (self.id_col, self.party_col, self.dob_col, self.reg_col)

    @property
    def election_codes(self) -> tuple[str, ...]:
        return tuple(e.code for e in self.elections)

    @property
    def scoring_columns(self) -> tuple[str, ...]:
        """Role columns then elections oldest first: the columns that define a voter row."""
        return self.role_columns + self.election_codes

    @property
    def cleaned_columns(self) -> tuple[str, ...]:
        return tuple(e.cleaned for e in self.elections)

    @property
    def weighted_columns(self) -> tuple[str, ...]:
        return tuple(e.weighted for e in self.elections)

    @property
    def party_filter(self) -> tuple[str, ...] | None:
        return self.parties if self.parties else None

    @property
    def default_birth_year(self) -> int:
        return self.as_of.year - 18

    def with_options(self, **changes) -> VoterSpec:
        return replace(self, **changes)


def spec_from_calendar(rows, **options) -> VoterSpec:
    """Build a spec from ``(election_code, election_date text)`` pairs."""
    elections = tuple(Election(parse_calendar_date(d), c) for c, d in rows)
    return VoterSpec(elections=elections, **options)
