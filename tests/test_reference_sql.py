"""Each job with a reference statement returns the same rows as DuckDB."""

import importlib

import pytest

from claimflow.jobs import sql as refsql
from tests.compare import compare, duck

JOB_MODULES = ["claimflow.jobs.layers", "claimflow.jobs.fraud", "claimflow.jobs.runlog", "claimflow.jobs.adapter", "claimflow.jobs.warehouse"]


def job(name):
    for m in JOB_MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", refsql.names())
def test_matches_reference(spark, sf001, name):
    con = duck(sf001)
    problems = compare(job(name)(spark, sf001), con, refsql.reference_sql(name))
    assert not problems, "\n".join(problems)
