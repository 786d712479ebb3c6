"""A small hand-checkable voter file with odd rows, and its run configuration.

Every row is made up for the tests. Four elections; parties D and R are kept.
Weights: g12 2/5, p14 5/6, g14 4/7, g16 1/4 (eligible/voted counts 5/3, 6/1, 7/3, 8/6).
"""

from __future__ import annotations

import datetime as dt

from civicscore.spec import Election, VoterSpec

ELECTIONS = (
    Election(dt.date(2012, 11, 6), "g12"),
    Election(dt.date(2014, 6, 3), "p14"),
    Election(dt.date(2014, 11, 4), "g14"),
    Election(dt.date(2016, 11, 8), "g16"),
)

COLUMNS = ["voter_id", "party", "dob", "reg_date", "g12", "p14", "g14", "g16", "county_code"]

# voter_id, party, dob, reg_date, g12, p14, g14, g16, county
ROWS = [
    ("1", "D", "03/15/1950", "01/10/2000", "Y", "Y", "Y", "Y", "001"),  # always votes
    ("2", "R", "7/4/1980", "5/5/2008", "A", None, None, "Y", "001"),  # unpadded dates, absentee code
    ("3", "D", None, "01/01/2015", "Y", None, "Y", None, "002"),  # history before registration
    ("4", "R", "null", "11/04/2014", None, None, "Y", "Y", "002"),  # registered on election day
    ("5", "D", "12/31/1975", "02/02/2010", "null", "null", "null", "Y", "001"),  # late first vote
    ("6", "D", "06/01/1998", "09/01/2016", None, None, None, "Y", "003"),  # recent registrant
    ("7", "R", "01/01/1960", "03/03/2005", None, None, None, None, "003"),  # no history
    ("8", "D", "02/02/1970", None, "Y", None, None, "Y", "001"),  # missing registration
    ("9", "R", "03/03/1985", "not-a-date", "Y", "Y", None, None, "002"),  # malformed registration
    ("10", "D", "04/04/1990", "01/01/2016", None, "N", None, "Y", "003"),  # did-not-vote code first
    ("11", "G", "05/05/1965", "01/01/2001", "Y", "Y", "Y", "Y", "001"),  # filtered out
    ("12", None, "06/06/1966", "01/01/2001", "Y", None, None, "Y", "001"),  # null party, filtered out
]

# voter_id -> (year_of_birth, effective_reg_date, cleaned g12..g16, weighted_turnout, normalized, n_eligible, imputed)
EXPECTED = {
    "1": (1950, dt.date(2012, 11, 6), (1, 1, 1, 1), 2.054762, 1.0, 4, 1.0),
    "2": (1980, dt.date(2012, 11, 6), (1, 0, 0, 1), 0.65, 0.316338, 4, 0.316338),
    "3": (1999, dt.date(2012, 11, 6), (1, 0, 1, 0), 0.971429, 0.472769, 4, 0.472769),
    "4": (1999, dt.date(2014, 11, 4), (None, None, 1, 1), 0.821429, 1.0, 2, 0.912128),
    "5": (1975, dt.date(2016, 11, 8), (0, 0, 0, 1), 0.25, 1.0, 4, 1.0),
    "6": (1998, dt.date(2016, 11, 8), (None, None, None, 1), 0.25, 1.0, 1, 0.824256),
    "7": (1960, dt.date(2017, 1, 15), (0, 0, 0, 0), 0.0, None, 4, 0.0),
    "8": (1970, dt.date(2012, 11, 6), (None, None, None, None), 0.0, 0.0, 0, 1.0),
    "9": (1985, dt.date(2012, 11, 6), (None, None, None, None), 0.0, 0.0, 0, 0.316338),
    "10": (1990, dt.date(2014, 6, 3), (None, 0, 0, 1), 0.25, 1.0, 3, 1.0),
}


def spec(**changes) -> VoterSpec:
    options = dict(elections=ELECTIONS, parties=("D", "R"), as_of=dt.date(2017, 1, 15), num_valid=3)
    options.update(changes)
    return VoterSpec(**options)


def frame(spark, rows=ROWS, columns=COLUMNS):
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(rows, schema)
