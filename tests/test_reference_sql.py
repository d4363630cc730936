"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from frostline.plans import checks, feed, grading, loads, reporting
from frostline.plans.sql import reference_sql
from frostline.streaming import feed as stream

from .compare import diff, duckdb_for

MODULES = [reporting, checks, feed, grading, loads, stream]
SQL = reference_sql()


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, name):
    con = duckdb_for(folder)
    problem = diff(job(name)(spark, folder), con, SQL[name])
    assert problem == "", f"{name}: {problem}"
