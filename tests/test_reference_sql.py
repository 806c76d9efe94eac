"""Every query that has reference SQL returns the same rows as that SQL in DuckDB."""

import pytest
import sys, os
sys.path.insert(0, os.path.dirname(__file__))

from chainlens.operators.reference import reference_sql
from chainlens.plans import queries
from compare import duckdb_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    query = getattr(queries, name)
    got = spark_rows(query(spark, sf001))
    want = duckdb_rows(SQL[name], sf001)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables_match_reference_sql(spark, data_root, name):
    folder = f"{data_root}/odd"
    assert spark_rows(getattr(queries, name)(spark, folder)) == duckdb_rows(SQL[name], folder)
