"""Every job that has a reference query returns exactly its rows."""

import pytest

from encore import jobs
from encore.plans import sql

from compare import assert_same, duck


@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), sql.load(name))


@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), sql.load(name))
