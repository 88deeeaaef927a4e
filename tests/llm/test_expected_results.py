"""Test that Spark jobs match the results of their reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tests.helpers import assert_same_rows
from wardcast.llm import queries, queries_sql

CASES = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passage_removal: queries_sql.REPEATED_PASSAGE_REMOVAL,
}


@pytest.mark.parametrize("job", CASES)
def test_job_matches_reference_sql(spark, tiny_data, job):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{tiny_data}/{name}.parquet").create_view(name)
    assert_same_rows(
        job(spark, tiny_data).toArrow(), connection.sql(CASES[job]).to_arrow_table()
    )
