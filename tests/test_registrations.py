"""The registration merge against a sequential fold of the change feed, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from civicscore.operators.registrations import (
    CHANGE_COLUMNS,
    apply_registration_changes,
    party_switchers,
    registration_history_scd2,
)

VOTER_COLUMNS = ["voter_id", "county_code", "party", "dob", "reg_date", "status", "res_address", "last_name", "g2022"]
CHANGE_SCHEMA = (
    "change_id bigint, voter_id bigint, change_type string, changed_at timestamp, party string, dob string, "
    "reg_date string, county_code string, precinct string, status string, res_address string"
)

# All rows are made up for the test.
VOTERS = [
    (1, "001", "DEM", "1/1/1970", "1/1/2000", "ACTIVE", "1 Elm St", "Ames", "Y"),
    (1, "001", "DEM", "1/1/1970", "1/1/2000", "ACTIVE", "9 Oak Rd", "Ames", "Y"),  # same voter, other address
    (2, "002", "REP", "2/2/1980", "2/2/2010", "ACTIVE", "2 Elm St", "Bell", None),
    (5, "005", "UNA", "5/5/1955", "5/5/2005", "ACTIVE", "5 Elm St", "Cole", "A"),
    (6, "006", "DEM", "6/6/1966", "6/6/2006", "ACTIVE", "6 Elm St", "Dunn", "N"),
    (7, "007", "REP", "7/7/1977", "7/7/2007", "ACTIVE", "7 Elm St", "Eck", None),
    (8, "008", "DEM", "8/8/1988", "8/8/2008", "INACTIVE", "8 Elm St", "Fox", "Y"),
    (9, "009", "UNA", "9/9/1999", "9/9/2019", "ACTIVE", "9 Elm St", "Gray", None),
    (10, "010", "REP", "1/10/1950", "1/10/1990", "ACTIVE", "10 Elm St", "Hale", "Y"),
    (10, "010", "REP", "1/10/1950", "1/10/1990", "ACTIVE", "10 Elm St", "Hale", "Y"),  # exact repeat
]


def t(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


# change_id, voter_id, type, changed_at, party, dob, reg_date, county, precinct, status, res_address
CHANGES = [
    (101, 1, "UPDATE", t(2), "REP", None, None, None, None, None, None),
    (102, 1, "UPDATE", t(3), None, None, None, None, None, None, "1 New Ave"),  # rows become equal
    (201, 2, "REMOVE", t(2), None, None, None, None, None, None, None),
    (202, 2, "NEW", t(4), "DEM", None, "1/4/2023", "002", "002-001", "ACTIVE", "2 New Ave"),
    (301, 3, "UPDATE", t(2), "LIB", None, None, None, None, None, None),  # no row yet: no effect
    (302, 3, "NEW", t(3), "GRE", "3/3/2003", "1/3/2023", "003", None, "ACTIVE", "3 New Ave"),
    (303, 3, "UPDATE", t(5), None, None, None, "033", None, None, None),
    (401, 4, "UPDATE", t(2), "DEM", None, None, None, None, None, None),  # never exists
    (501, 5, "NEW", t(2), "DEM", None, None, None, None, None, None),  # acts as update
    (601, 6, "UPDATE", t(2, 12), "REP", None, None, None, None, None, None),
    (602, 6, "UPDATE", t(2, 12), "UNA", None, None, None, None, None, None),  # same instant, later id wins
    (701, 7, "REMOVE", t(2), None, None, None, None, None, None, None),
    (702, 7, "UPDATE", t(3), "DEM", None, None, None, None, None, None),  # removed: no effect
    (802, 8, "UPDATE", t(6), None, None, None, None, None, "ACTIVE", None),  # arrives first, applies last
    (801, 8, "UPDATE", t(1), None, None, None, None, None, "MOVED", "8 New Ave"),
    (901, 9, "REMOVE", t(2), None, None, None, None, None, None, None),
    (902, 9, "NEW", t(3), "UNA", None, None, None, None, None, None),
    (903, 9, "REMOVE", t(4), None, None, None, None, None, None, None),
    (1001, 10, "REMOVE", t(7), None, None, None, None, None, None, None),
    (1002, 10, "NEW", t(7), "REP", "1/10/1950", "1/10/1990", "010", None, "ACTIVE", "10 Elm St"),  # anew at once
    (101, 1, "UPDATE", t(2), "REP", None, None, None, None, None, None),  # replayed copy
]
CHANGE_FIELDS = ["change_id", "voter_id", "change_type", "changed_at", "party", "dob", "reg_date",
                 "county_code", "precinct", "status", "res_address"]


def sequential_fold(voters, changes, voter_columns):
    """Apply changes one at a time, in (changed_at, change_id) order, replays once."""
    state: dict = {}
    for row in voters:
        state.setdefault(row[0], []).append(dict(zip(voter_columns, row)))
    seen = {}
    for c in changes:
        seen[c[0]] = dict(zip(CHANGE_FIELDS, c))
    for c in sorted(seen.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        vid, kind = c["voter_id"], c["change_type"]
        values = {k: c[k] for k in CHANGE_COLUMNS if k in voter_columns and c[k] is not None}
        rows = state.get(vid, [])
        if kind == "REMOVE":
            state[vid] = []
        elif rows:
            for r in rows:
                r.update(values)
        elif kind == "NEW":
            new = {k: None for k in voter_columns}
            new.update(values, voter_id=vid)
            state[vid] = [new]
    return {tuple(r[k] for k in voter_columns) for rows in state.values() for r in rows}


def _frames(spark):
    voters = spark.createDataFrame(
        VOTERS, "voter_id bigint, county_code string, party string, dob string, reg_date string, "
        "status string, res_address string, last_name string, g2022 string",
    )
    changes = spark.createDataFrame(CHANGES, CHANGE_SCHEMA)
    return voters, changes


def test_merge_matches_sequential_fold(spark):
    voters, changes = _frames(spark)
    got = apply_registration_changes(voters, changes).collect()
    assert len(got) == len({tuple(r) for r in got}), "repeats must appear once"
    assert {tuple(r) for r in got} == sequential_fold(VOTERS, CHANGES, VOTER_COLUMNS)


def test_merge_ignores_feed_order(spark):
    voters, changes = _frames(spark)
    forward = {tuple(r) for r in apply_registration_changes(voters, changes).collect()}
    backward = spark.createDataFrame(list(reversed(CHANGES)), CHANGE_SCHEMA).repartition(3)
    assert {tuple(r) for r in apply_registration_changes(voters, backward).collect()} == forward


def test_party_switchers(spark):
    voters, changes = _frames(spark)
    current = apply_registration_changes(voters, changes)
    got = {(r["voter_id"], r["old_party"], r["new_party"]) for r in party_switchers(voters, current).collect()}
    assert got == {(1, "DEM", "REP"), (2, "REP", "DEM"), (5, "UNA", "DEM"), (6, "DEM", "UNA")}


def test_history_ends_in_the_current_table(spark):
    voters, changes = _frames(spark)
    versions = registration_history_scd2(voters, changes)
    current = versions.where("is_current").select(*VOTER_COLUMNS).distinct()
    want = sequential_fold(VOTERS, CHANGES, VOTER_COLUMNS)
    assert {tuple(r) for r in current.collect()} == want


def sequential_versions(voters, changes, voter_columns):
    """Brute force: each file row followed through its voter's changes, one instant after the other."""
    out = []
    by_voter = {row[0]: {} for row in voters}
    for c in changes:
        by_voter.setdefault(c[1], {})[c[0]] = dict(zip(CHANGE_FIELDS, c))
    for vid, seen in by_voter.items():
        lines = sorted({row for row in voters if row[0] == vid}, key=str) or [None]
        created = set()
        for line in lines:
            row, start, from_file = line and dict(zip(voter_columns, line)), None, True
            in_time = sorted(seen.values(), key=lambda c: (c["changed_at"], c["change_id"]))
            for at, group in itertools.groupby(in_time, key=lambda c: c["changed_at"]):
                old, was_from_file = row and tuple(row.values()), from_file
                for c in group:
                    values = {k: c[k] for k in CHANGE_COLUMNS if k in voter_columns and c[k] is not None}
                    if c["change_type"] == "REMOVE":
                        row, from_file = None, False
                    elif row:
                        row = row | values
                    elif c["change_type"] == "NEW":
                        row = dict.fromkeys(voter_columns) | values | {"voter_id": vid}
                if old != (row and tuple(row.values())):
                    if old:
                        (out.append if was_from_file else created.add)((*old, start, at))
                    start = at
            if row:
                (out.append if from_file else created.add)((*row.values(), start, None))
        out += created
    return out


def _hot_changes():
    """Odd cases plus one voter with many changes (spread over partitions); made up."""
    hot = []
    kinds = ["UPDATE", "UPDATE", "NEW", "UPDATE", "REMOVE", "UPDATE", "NEW", "UPDATE"]
    for i in range(400):
        kind = kinds[i % len(kinds)]
        party = None if i % 3 == 0 else f"P{i % 7}"
        address = None if i % 5 else f"{i} Hot St"
        at = dt.datetime(2023, 3, 1) + dt.timedelta(hours=i // 2)  # pairs share an instant
        hot.append((10_000 + i, 5, kind, at, party, None, None, None, None, None, address))
    return CHANGES + hot


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_history_versions_match_brute_force(spark, slices):
    changes_rows = _hot_changes()
    voters, _ = _frames(spark)
    changes = spark.createDataFrame(changes_rows, CHANGE_SCHEMA).repartition(5)
    versions = registration_history_scd2(voters, changes, partitions=slices).collect()
    assert all(r.valid_from is None or r.valid_to is None or r.valid_from < r.valid_to for r in versions)
    assert all(r.is_current == (r.valid_to is None) for r in versions)
    got = [tuple(r[k] for k in [*VOTER_COLUMNS, "valid_from", "valid_to"]) for r in versions]
    assert sorted(got, key=str) == sorted(sequential_versions(VOTERS, changes_rows, VOTER_COLUMNS), key=str)


def test_history_current_rows_equal_the_merge_on_the_tables(spark, sf001):
    from civicscore.plans import registrations as jobs

    versions = jobs.registration_history_scd2(spark, sf001)
    voters = spark.read.parquet(f"{sf001}/voter_file.parquet")
    current = versions.where("is_current").select(*voters.columns).distinct()
    merged = jobs.current_registrations(spark, sf001)
    assert current.exceptAll(merged).count() == 0 and merged.exceptAll(current).count() == 0
