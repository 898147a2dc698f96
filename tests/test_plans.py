"""Plan checks: reports stay on the JVM and period filters reach the Parquet scans."""

import pytest

from fieldkpi.plans import reports
from fieldkpi.plans.star import materialized_clean_star
from tests.support import sf_dir

JVM_ONLY = ["doctor_kpi", "territory_kpi", "top_prescribers", "regional_scorecard", "share_trend", "sales_measures",
            "growth_kpis", "call_decile_response", "revenue_concentration", "fk_orphan_check", "doctor_white_space"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_report_plans(spark, name):
    plan = _plan(getattr(reports, name)(spark, sf_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_ttm_range_is_pushed_into_the_fact_scan(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(reports.doctor_kpi(spark, sf_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "fact_prescriptions" in line]
    assert scans and all("GreaterThanOrEqual(month_id,202401)" in line for line in scans)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.doctor_geo(spark, sf_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "dim_region" in line)
    schema = scan[scan.index("ReadSchema"):]
    assert "region_name" in schema and "state" not in schema and "rm_id" not in schema


def test_jobs_read_pruned_columns_and_months_of_the_cleaned_facts(spark):
    star = materialized_clean_star(spark, sf_dir("sf0.001"))
    kept = star.fact_prescriptions.filter("month_id >= 202401").groupBy("doctor_id").sum("revenue")
    scan = next(line for line in _plan(kept).splitlines() if "FileScan" in line)
    assert "GreaterThanOrEqual(month_id,202401)" in scan
    assert "units_prescribed" not in scan[scan.index("ReadSchema"):]
