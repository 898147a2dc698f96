"""SQL table functions for analysts: top doctors, top hospitals, under-served territories.

``register_sql_functions`` materialises the rankings once with the
distributed ranking helpers and registers SQL table functions that only
filter them, so ``SELECT * FROM fn_top_doctors(1004, 20)`` is a cheap lookup
rather than a sort of every doctor in one task. Parameters mirror the Python
operators in ``fieldkpi.operators.routines``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fieldkpi.functions import ranking
from fieldkpi.operators import routines, views
from fieldkpi.sources.tables import Star, durable


def register_sql_functions(spark: SparkSession, star: Star) -> None:
    """Register fn_top_doctors, fn_top_hospitals and fn_underserved_territories over ``star``."""
    names = star.dim_doctor.select("doctor_id", "doctor_name")
    dk = views.doctor_kpi(star).join(names, "doctor_id").select(
        "doctor_id", "doctor_name", "specialty", "region_id", "region_name", "ttm_revenue", "ttm_units")
    order = [F.col("ttm_revenue").desc(), F.col("doctor_id").asc()]
    national = ranking.tie_first(ranking.ordered(dk, order), "ttm_revenue", name="national_rank")
    national = national.select(*dk.columns, "national_rank", ranking.ntile(10).alias("national_decile"))
    regional = ranking.tie_first(ranking.ordered(national, order, group="region_id"), "ttm_revenue",
                                 group="region_id", name="region_rank")
    regional = regional.select(*national.columns, "region_rank", ranking.ntile(10).alias("region_decile"))
    durable(regional).createOrReplaceTempView("doctor_rankings")

    hospitals = routines.hospital_values(star)
    hospitals = ranking.ordered(hospitals, [F.col("ttm_revenue").desc(), F.col("hospital_id").asc()])
    durable(hospitals.drop("group_rows")).createOrReplaceTempView("hospital_rankings")

    tk = views.territory_kpi(star)
    p50 = ranking.percentiles(tk, "total_panel", {"p50": 0.5}).select("p50").scalar()
    screened = ranking.ordered(tk.filter(F.col("total_panel") > p50), [
        F.col("coverage_pct").asc(), F.col("total_panel").desc(), F.col("territory_id").asc()])
    durable(screened.drop("group_rows")).createOrReplaceTempView("underserved_rankings")

    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION fn_top_doctors(p_region_id BIGINT, p_limit INT)
        RETURNS TABLE (rank_in_scope INT, doctor_id BIGINT, doctor_name STRING, specialty STRING,
                       region_name STRING, ttm_revenue DECIMAL(24,2), ttm_units BIGINT, decile INT)
        RETURN SELECT CASE WHEN p_region_id IS NULL THEN national_rank ELSE region_rank END, doctor_id,
                      doctor_name, specialty, region_name, ttm_revenue, ttm_units,
                      CASE WHEN p_region_id IS NULL THEN national_decile ELSE region_decile END
               FROM doctor_rankings
               WHERE (p_region_id IS NULL AND national_rank <= p_limit)
                  OR (region_id = p_region_id AND region_rank <= p_limit)""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION fn_top_hospitals(p_limit INT)
        RETURNS TABLE (hospital_id BIGINT, hospital_name STRING, hospital_type STRING, region_name STRING,
                       bed_count INT, affiliated_doctors BIGINT, ttm_revenue DECIMAL(24,2))
        RETURN SELECT hospital_id, hospital_name, hospital_type, region_name, bed_count, affiliated_doctors,
                      ttm_revenue
               FROM hospital_rankings WHERE position <= p_limit""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION fn_underserved_territories(p_limit INT)
        RETURNS TABLE (territory_id BIGINT, region_name STRING, zone_name STRING, rep_name STRING,
                       n_doctors BIGINT, coverage_pct DOUBLE, total_panel BIGINT, ttm_revenue DECIMAL(24,2))
        RETURN SELECT territory_id, region_name, zone_name, rep_name, n_doctors, coverage_pct, total_panel,
                      ttm_revenue
               FROM underserved_rankings WHERE position <= p_limit""")
