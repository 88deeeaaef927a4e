"""Test each job that has a reference SQL query against the result of that query in DuckDB."""

from __future__ import annotations

import pkgutil
from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, connect
from wardcast import queries


def _get_jobs_with_sql() -> list:
    module_names = [module.name for module in pkgutil.iter_modules(queries.__path__)]
    cases = []
    for name in (name for name in module_names if f"{name}_sql" in module_names):
        statements = vars(import_module(f"{queries.__name__}.{name}_sql"))
        job_module = import_module(f"{queries.__name__}.{name}")
        cases += [
            pytest.param(job, statements[job_name.upper()], id=job_name)
            for job_name, job in vars(job_module).items()
            if getattr(job, "__module__", "") == job_module.__name__
            and job_name.upper() in statements
        ]
    return cases


@pytest.mark.parametrize(("job", "sql"), _get_jobs_with_sql())
def test_job_matches_reference_sql(spark, tiny_data, job, sql):
    expected = connect(tiny_data).sql(sql).to_arrow_table()
    assert_same_rows(job(spark, tiny_data).toArrow(), expected)
