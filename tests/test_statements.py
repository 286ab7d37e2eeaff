"""Check that each job with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from buyerlens.jobs import JOBS
from buyerlens.statements import load_sql_statements
from tests.support import assert_same_rows, connect_duckdb

STATEMENTS = load_sql_statements()


def assert_matches_statement(spark, job_name, data_dir):
    actual = JOBS[job_name](spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(STATEMENTS[job_name]).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert assert_matches_statement(spark, name, small_dir).num_rows > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, odd_dir, many_partitions, name
):
    assert assert_matches_statement(spark, name, odd_dir).num_rows > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_handles_empty_tables(spark, empty_dir, name):
    if name == "load_daily_snapshot":
        with pytest.raises(
            FileNotFoundError, match="grass_region=TW/grass_date=2020-10-31"
        ):
            JOBS[name](spark, empty_dir)
    else:
        assert_matches_statement(spark, name, empty_dir)
