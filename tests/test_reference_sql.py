"""Every job with reference SQL gives the same rows as DuckDB on that SQL."""

import pytest

from mercato.catalog import JOBS, REFERENCE_SQL
from tests.frames import assert_same, duck

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), duck(sf001), REFERENCE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same(JOBS[name](spark, odd), duck(odd), REFERENCE_SQL[name])
