"""Links between records of one person, on made-up people."""

from __future__ import annotations

import random

from civicscore.operators.linkage import link_records, match_chances
from tests.fixtures import spec

SCHEMA = "voter_id long, last_name string, first_name string, middle_name string, gender string, dob string, county_code string"


def people(n, seed=1):
    rng = random.Random(seed)
    name = lambda: "".join(rng.choice(["ka", "lo", "mi", "ter", "san", "vel", "dro"]) for _ in range(3)).title()
    return [(i, name(), name(), rng.choice([None, name()]), rng.choice("FM"), f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(1930, 2000)}", f"{rng.randint(1, 9):03}") for i in range(1, n + 1)]


def test_people_are_found_again_whatever_was_written_differently(spark):
    rows = people(300)
    again = [
        (1001, rows[0][1], rows[0][2][0] + rows[0][2][2:], *rows[0][3:]),  # a letter left out
        (1002, rows[1][2], rows[1][1], *rows[1][3:]),  # names swapped
        (1003, *rows[2][1:5], rows[2][5][:-1] + ("1" if rows[2][5][-1] == "0" else "0"), rows[2][6]),  # another year
        (1004, rows[3][1].upper() + " ", *rows[3][2:5], "null", rows[3][6]),  # no birth date
        (1005, *rows[4][1:]),
    ]
    odd = [(2001, None, None, None, None, None, None), (2002, None, None, None, None, None, None), (2003, "", "x", None, "F", "bad", "001"), rows[7]]
    got = link_records(spark.createDataFrame([*rows, *again, *odd], SCHEMA), spec())
    assert sorted(map(tuple, got.collect())) == [(i, 1000 + i) for i in range(1, 6)]


def test_relatives_are_told_apart(spark):
    # Twins: equal last names and birth dates, other first and middle names.
    twins = [(i + 500, r[1], "Qu" + p[2].lower(), p[3], r[4], r[5], r[6]) for (i, *_), r, p in zip(people(100), people(100), people(100, 2))]
    again = [(i + 1000, *rest) for i, *rest in people(100)]
    got = link_records(spark.createDataFrame([*people(100), *twins, *again], SCHEMA), spec())
    assert sorted(map(tuple, got.collect())) == [(i, i + 1000) for i in range(1, 101)]


def test_no_pairs_no_links(spark):
    assert link_records(spark.createDataFrame(people(1), SCHEMA), spec()).collect() == []
    assert match_chances({}) == {}
