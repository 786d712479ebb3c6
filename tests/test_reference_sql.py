"""Every job with reference SQL returns the same rows as the SQL, at scale factor 0.01."""

from __future__ import annotations

import pytest

from civicscore.plans import feed, registrations, reference_sql, reports, scoring
from civicscore.streaming import feeds as feed_streams
from civicscore.streaming import registrations as registration_streams
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import TABLES

MODULES = (scoring, reports, feed, registrations, feed_streams, registration_streams)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001, TABLES)


@pytest.mark.parametrize("name", sorted(reference_sql.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = job(name)(spark, sf001)
    n = assert_same_rows(df, con, reference_sql.REFERENCE_SQL[name])
    assert n >= 0
