"""Named jobs of the library, each a function ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from starmetrics.plans import activity, catalog, clustered, date_roles, derived, orders, storage, summaries, time_reports, value_profile
from starmetrics.registry import JOBS

# Importing the plan modules runs their @job decorators, which fill JOBS.
JOB_MODULES = [summaries, time_reports, catalog, derived, storage, orders, date_roles, activity, clustered, value_profile]


def available_jobs() -> dict:
    """Job name -> function for every registered job."""
    return dict(JOBS)
