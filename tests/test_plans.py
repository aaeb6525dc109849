"""Physical plans: filters reach the scan, and Python runs only where it must."""

from __future__ import annotations

import re

from menucast.plans import customer_jobs as CJ
from menucast.plans import demand_jobs as DJ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_bound_reaches_the_order_scan(spark, sf0001):
    plan = _plan(DJ.latest_week_demand_job(spark, sf0001))
    assert "GreaterThanOrEqual(created,1733097600)" in plan
    assert "EqualTo(status,Fulfilled)" in plan


def test_relational_jobs_stay_in_the_jvm(spark, sf0001):
    for job in (DJ.weekly_demand_fulfilled_job, DJ.dense_weekly_demand_job, DJ.seasonal_decomposition_job,
                DJ.demand_density_job, CJ.recent_user_activity_job, CJ.item_details_job):
        plan = _plan(job(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(DJ.weekly_demand_fulfilled_job(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert len(schemas) == 3
    assert all("title" not in s and "latitude" not in s for s in schemas)
