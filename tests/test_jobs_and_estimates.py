"""Write jobs (snapshots, reruns, the check gate) and the approximate statistics' error bounds."""

import pytest
from pyspark.sql import functions as F

from fieldkpi.operators import planning, views
from fieldkpi.plans import jobs
from fieldkpi.plans.star import load_clean_star
from fieldkpi.sources import snapshots
from tests.support import sf_dir


def test_publish_is_repeatable_and_switches_whole_snapshots(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    first = {r.table_name: r.row_count for r in jobs.publish_warehouse(spark, folder, scratch_dir).collect()}
    sid_1 = snapshots.latest_snapshot(spark, scratch_dir, "published")
    # A run that stops midway leaves tables in a snapshot that is never committed.
    half = snapshots.snapshot_path(scratch_dir, "published", "uncommitted-run", "dim_region")
    spark.read.parquet(f"{folder}/dim_region.parquet").write.parquet(half)
    assert snapshots.latest_snapshot(spark, scratch_dir, "published") == sid_1
    second = {r.table_name: r.row_count for r in jobs.publish_warehouse(spark, folder, scratch_dir).collect()}
    assert first == second and first["dim_month"] == 36
    sid_2 = snapshots.latest_snapshot(spark, scratch_dir, "published")
    assert sid_2 != sid_1
    a = spark.read.parquet(snapshots.snapshot_path(scratch_dir, "published", sid_1, "fact_prescriptions"))
    b = spark.read.parquet(snapshots.snapshot_path(scratch_dir, "published", sid_2, "fact_prescriptions"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert spark.table("period_flags").filter(F.col("period_band") == "TTM").count() == 12
    assert spark.sql("SELECT * FROM fn_top_hospitals(5)").count() <= 5


def test_validation_gate_and_failure(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    report = {r.check_name: r for r in jobs.validate_tables(spark, folder, scratch_dir).collect()}
    structural = [r.passed for r in report.values() if r.category == "structural"]
    assert report["gate"].passed == all(structural)
    assert report["all"].passed == all(r.passed for r in report.values() if r.category != "summary")
    if not report["all"].passed:
        with pytest.raises(jobs.ChecksFailed):
            jobs.validate_tables(spark, folder, scratch_dir, fail=True)


def test_clean_counts_reconcile(spark, scratch_dir):
    rows = jobs.clean_tables(spark, sf_dir("sf0.01"), scratch_dir).collect()
    assert len(rows) == 12
    for r in rows:
        assert r.rows_dropped == r.rows_read - r.rows_kept >= 0
        if r.table_name.startswith("dim_"):
            assert r.rows_dropped == 0


def test_approximate_distinct_doctors_within_five_percent(spark):
    star = load_clean_star(spark, sf_dir("sf0.01"))
    approx = planning.approx_active_doctors(star)
    geo = views.doctor_geo(star).select("doctor_id", "zone_name")
    exact = (star.fact_prescriptions.filter(F.col("month_id").isin(star.calendar.months())).join(geo, "doctor_id")
             .groupBy("zone_name", "month_id").agg(F.count_distinct("doctor_id").alias("exact")))
    joined = exact.join(approx, ["zone_name", "month_id"], "full").collect()
    assert joined and all(r.exact and abs(r.active_doctors - r.exact) <= 0.05 * r.exact for r in joined)


def test_approximate_thresholds_are_near_rank_values(spark):
    star = load_clean_star(spark, sf_dir("sf0.01"))
    ds, tk = views.doctor_summary(star), views.territory_kpi(star)
    sources = {"doctor_ttm_calls": (ds, "ttm_calls"), "doctor_panel": (ds, "patient_panel_size"),
               "territory_coverage_pct": (tk, "coverage_pct"), "territory_total_panel": (tk, "total_panel")}
    for r in planning.approx_coverage_thresholds(star).collect():
        df, col = sources[r.measure]
        values = sorted(float(x[0]) for x in df.select(col).dropna().collect())
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        # Ranks are whole numbers, so the bound is never tighter than one rank.
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= max(0.01 * n, 1)


def test_incentive_table_is_replaced_by_the_latest_run(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    first = jobs.rep_incentives(spark, folder, scratch_dir, high=1e12, low=1e12)
    assert first.filter(F.col("incentive_bonus") != 0).count() == 0
    second = jobs.rep_incentives(spark, folder, scratch_dir, high=0, low=0)
    latest = snapshots.read_snapshot_table(spark, scratch_dir, "incentives", "rep_incentives")
    assert latest.filter(F.col("incentive_bonus") == 0).count() == latest.filter(F.col("total_revenue") == 0).count()
    assert second.count() == latest.count() == first.count()
