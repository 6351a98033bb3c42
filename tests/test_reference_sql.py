"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from stemtafel.plans import candidate_jobs, count_jobs, report_jobs, star_jobs
from stemtafel.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same_rows

JOB_MODULES = [count_jobs, candidate_jobs, star_jobs, report_jobs]


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(name)(spark, tables_dir), tables_dir, REFERENCE_SQL[name])
