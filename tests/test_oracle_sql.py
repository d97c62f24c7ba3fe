"""Every query with reference SQL returns exactly the rows its SQL states."""

from __future__ import annotations

import pytest

from txnsentry import jobs
from txnsentry.oracles import ORACLE_SQL
from tests.helpers import assert_same_rows, duck, rows_of, sql_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    got = rows_of(df)
    expected = sql_rows(con, ORACLE_SQL[name])
    assert_same_rows(got, expected)
