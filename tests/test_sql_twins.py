"""Each report against its DuckDB twin over the same sample tables."""

import os

import pytest

from fieldkpi.operators import (
    arrivals,
    planning,
)
from fieldkpi.plans import jobs, reports
from tests.support import assert_same, data_root, sf_dir


def _plan(name):
    if name == "rep_incentives":
        from fieldkpi.operators.routines import rep_incentives
        from fieldkpi.plans.star import load_clean_star
        return lambda spark, folder: rep_incentives(load_clean_star(spark, folder))
    return getattr(reports, name)


JOB_TWINS = {
    "clean_tables": jobs.CLEAN_TABLES_SQL,
    "validate_tables": jobs.VALIDATE_TABLES_SQL,
    "publish_warehouse": jobs.PUBLISH_WAREHOUSE_SQL,
    "diagnostic_report": jobs.DIAGNOSTIC_REPORT_SQL,
    "dashboard_extracts": jobs.DASHBOARD_EXTRACTS_SQL,
    "opportunity_register": jobs.OPPORTUNITY_REGISTER_SQL,
    "rejected_rows": arrivals.REJECTED_ROWS_SQL,
    "report_as_known": arrivals.REPORT_AS_KNOWN_SQL,
    "territory_plan": planning.TERRITORY_PLAN_SQL,
}


@pytest.mark.parametrize("name", sorted(JOB_TWINS))
def test_job_output_matches_sql_twin(spark, scratch_dir, name):
    folder = sf_dir("sf0.01")
    assert_same(getattr(jobs, name)(spark, folder, scratch_dir), JOB_TWINS[name], folder, tol=1e-6)


def test_territory_plan_matches_sql_twin_on_odd_rows(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    assert_same(jobs.territory_plan(spark, folder, scratch_dir), planning.TERRITORY_PLAN_SQL, folder, tol=1e-6)


def test_value_deciles_within_therapeutic_areas(spark):
    from fieldkpi.plans.star import load_clean_star
    folder = sf_dir("sf0.01")
    out = planning.value_deciles(load_clean_star(spark, folder), within="ta")
    assert_same(out, planning.VALUE_DECILES_BY_TA_SQL, folder, tol=1e-6)
