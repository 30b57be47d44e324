"""Every query with reference SQL returns exactly what the SQL returns (sf0.01)."""

import pytest

from shoplens import jobs
from shoplens.oracles import ORACLE_SQL
from tests.compare import diff, duckdb_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    cols, ref = duckdb_rows(sf001, ORACLE_SQL[name])
    problem = diff(df.columns, got, cols, ref)
    assert problem is None, f"{name}: {problem}"
