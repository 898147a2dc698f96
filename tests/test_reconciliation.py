"""Totals reconcile across views that aggregate the same cleaned rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from fieldkpi.operators import measures, routines, views
from fieldkpi.plans.star import load_clean_star
from tests.support import sf_dir


def test_totals_reconcile(spark):
    star = load_clean_star(spark, sf_dir("sf0.01"))
    rx_total = star.fact_prescriptions.agg(F.sum("revenue")).first()[0]
    enriched = views.rx_enriched(star).agg(F.sum("revenue")).first()[0]
    drill_all = measures.geo_drill(star).filter(F.col("level") == "all").first().revenue
    by_grain = measures.sales_measures(star).agg(F.sum("revenue")).first()[0]
    assert drill_all == enriched == by_grain
    monthly = measures.monthly_revenue_extract(star).agg(F.sum("revenue_cr")).first()[0]
    assert abs(monthly * 1e7 - float(rx_total)) < 1e-3
    portfolio = views.monthly_portfolio(star).agg(F.sum("revenue")).first()[0]
    assert portfolio <= rx_total + Decimal("0.00")
    summary = routines.data_summary(star).first()
    assert summary.rx_rows == star.fact_prescriptions.count()
    territories = views.territory_kpi(star).agg(F.sum("total_calls")).first()[0]
    doctors_in_territories = (star.dim_doctor.join(star.dim_territory.select("territory_id", "region_id"), "territory_id")
                              .join(star.dim_region.select("region_id"), "region_id").select("doctor_id"))
    calls = star.fact_sales_calls.join(doctors_in_territories, "doctor_id").agg(F.sum("calls_made")).first()[0]
    assert territories == calls


def test_histograms_and_grids_cover_every_doctor(spark):
    from fieldkpi.operators import analysis, planning
    star = load_clean_star(spark, sf_dir("sf0.01"))
    cal = star.calendar
    prescribers = star.fact_prescriptions.filter(F.col("month_id").isin(cal.months())).select("doctor_id").distinct()
    assert analysis.decile_migration(star).agg(F.sum("doctors")).first()[0] == prescribers.count()
    kpi_doctors = views.doctor_kpi(star).count()
    assert planning.nine_box(star).agg(F.sum("doctors")).first()[0] == kpi_doctors
    assert analysis.call_decile_response(star).agg(F.sum("doctors")).first()[0] == star.dim_doctor.count()
