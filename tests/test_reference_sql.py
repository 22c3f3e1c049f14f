"""Every query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from compare import differences, duckdb_result, rows_of
from hourfold.oracle import oracle_queries
from hourfold.plans import jobs

ORDERED = {"import_counts"}


def _check(spark, folder, name):
    sql = oracle_queries()[name]
    result = getattr(jobs, f"{name}_job")(spark, folder)
    columns = result.columns
    actual = rows_of(result.toPandas(), columns)
    expected = rows_of(duckdb_result(folder, sql), columns)
    assert differences(actual, expected, ordered=name in ORDERED) == []


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same on a copy of the tables with nulls, repeated rows and keys."""
    _check(spark, odd, name)
