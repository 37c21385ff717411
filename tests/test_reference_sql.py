"""Every query with reference SQL returns what the SQL returns, on the small and medium tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from groundwatch.operators import reference_sql, reference_sql_names
from groundwatch.plans import jobs

# Reference SQL named after a query states that query's exact result.
NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, tables_small, name):
    assert_same_rows(getattr(jobs, name)(spark, tables_small), tables_small, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_medium(spark, tables_medium, name):
    assert_same_rows(getattr(jobs, name)(spark, tables_medium), tables_medium, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, tables_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, tables_odd), tables_odd, reference_sql(name))
