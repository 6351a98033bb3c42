"""Every query's reference SQL, collected by query name from the job modules."""

from __future__ import annotations

from . import candidate_jobs, count_jobs, report_jobs, star_jobs

REFERENCE_SQL: dict[str, str] = {}
for _module in (count_jobs, candidate_jobs, star_jobs, report_jobs):
    REFERENCE_SQL.update(getattr(_module, "REFERENCE_SQL", {}))
