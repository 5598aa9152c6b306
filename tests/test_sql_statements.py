"""Every dataset job against the SQL statement of its result (DuckDB)."""

import pytest

from marquee.plans import dataset_jobs
from marquee.sql_statements import sql_statements
from tests.compare import diff, duckdb_rows

STATEMENTS = sql_statements()


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, sample, name):
    folder = f"{data_root}/{sample}"
    df = getattr(dataset_jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    columns, expected = duckdb_rows(STATEMENTS[name], folder)
    assert list(df.columns) == columns
    problems = diff(got, expected)
    assert not problems, problems


def test_every_statement_names_a_job():
    assert all(hasattr(dataset_jobs, name) for name in STATEMENTS)
