"""Parameterised table functions and procedures: top doctors and hospitals,
under-served territories, the warehouse summary and rep incentives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkpi.functions import ranking
from fieldkpi.operators import views
from fieldkpi.operators.views import MONEY, exact_round, view_sql
from fieldkpi.sources.tables import Star, durable


def top_doctors(star: Star, region_id: int | None = None, limit: int = 20) -> DataFrame:
    """Doctors with RANK <= limit by TTM revenue in the scope (a region, or all); ties kept.

    The rows with RANK <= limit are exactly those whose revenue is at least the
    limit-th largest, a prefix of the order; positions inside it are numbered
    with the distributed ``ordered`` helper because ties may make it large.
    """
    dk = views.doctor_kpi(star)
    if region_id is not None:
        dk = dk.filter(F.col("region_id") == region_id)
    names = star.dim_doctor.select("doctor_id", "doctor_name")
    # The scope feeds a count, a cut and the ranking: aggregate the facts behind it once.
    dk = durable(dk.join(names, "doctor_id"))
    n_scope = dk.select(F.count(F.lit(1))).scalar()
    cut = dk.orderBy(F.col("ttm_revenue").desc()).limit(limit).select(F.min("ttm_revenue")).scalar()
    kept = dk.filter(F.col("ttm_revenue") >= cut)
    o = ranking.ordered(kept, [F.col("ttm_revenue").desc(), F.col("doctor_id").asc()])
    o = ranking.tie_first(o, "ttm_revenue", name="rank_in_scope").withColumn("group_rows", n_scope)
    return o.select(
        "rank_in_scope", "doctor_id", "doctor_name", "specialty", "region_name", "ttm_revenue", "ttm_units",
        ranking.ntile(10).alias("decile"))


def top_hospitals(star: Star, limit: int = 20) -> DataFrame:
    """Hospitals by affiliated doctors' TTM revenue, hospitals without doctors kept at 0."""
    out = hospital_values(star)
    return out.orderBy(F.col("ttm_revenue").desc(), F.col("hospital_id").asc()).limit(limit)


def hospital_values(star: Star) -> DataFrame:
    """Every hospital whose territory and region exist, with affiliated doctors and their TTM revenue."""
    dk = views.doctor_kpi(star).select("doctor_id", "ttm_revenue")
    d = star.dim_doctor.select("doctor_id", "hospital_id").filter(F.col("hospital_id").isNotNull())
    per_hosp = d.join(dk, "doctor_id", "left").groupBy("hospital_id").agg(
        F.count_distinct("doctor_id").alias("affiliated_doctors"), F.sum("ttm_revenue").alias("ttm_revenue"))
    h = star.dim_hospital.select("hospital_id", "territory_id", "hospital_name", "hospital_type", "bed_count")
    geo = star.dim_territory.select("territory_id", "region_id").join(
        star.dim_region.select("region_id", "region_name"), "region_id")
    out = h.join(geo, "territory_id").join(per_hosp, "hospital_id", "left").select(
        "hospital_id", "hospital_name", "hospital_type", "region_name", "bed_count",
        F.coalesce(F.col("affiliated_doctors"), F.lit(0)).cast("long").alias("affiliated_doctors"),
        F.coalesce(F.col("ttm_revenue"), F.lit(0)).cast(MONEY).alias("ttm_revenue"))
    return out


def underserved_territories(star: Star, limit: int = 20) -> DataFrame:
    """Territories above the median panel, least covered first; no coverage threshold."""
    tk = durable(views.territory_kpi(star))
    p50 = ranking.percentiles(tk, "total_panel", {"p50": 0.5}).select("p50").scalar()
    kept = tk.filter(F.col("total_panel") > p50)
    return kept.orderBy(F.col("coverage_pct").asc(), F.col("total_panel").desc(), F.col("territory_id").asc()) \
        .limit(limit).select("territory_id", "region_name", "zone_name", "rep_name", "n_doctors", "coverage_pct",
                             "total_panel", "ttm_revenue")


def data_summary(star: Star) -> DataFrame:
    """One row: doctor count, cleaned Rx row count (orphans included), revenue in crore (0 dp)."""
    doctors = star.dim_doctor.select(F.count(F.lit(1))).scalar()
    rx = star.fact_prescriptions.agg(F.count(F.lit(1)).alias("rx_rows"), F.sum("revenue").alias("revenue"))
    return rx.select(
        doctors.cast("long").alias("doctors"), F.col("rx_rows").cast("long"),
        exact_round(F.col("revenue"), F.lit(10_000_000), 0).alias("revenue_cr"))


def rep_incentives(star: Star, high: float = 500000, low: float = 200000,
                   high_rate: float = 0.05, low_rate: float = 0.02) -> DataFrame:
    """All-history revenue credited doctor -> territory -> rep, and the tiered bonus on the whole amount.

    Bounds are exclusive; the bonus is rounded half up to paise.
    """
    per_doc = star.fact_prescriptions.groupBy("doctor_id").agg(F.sum("revenue").alias("revenue"))
    d = star.dim_doctor.select("doctor_id", "territory_id")
    reps = star.dim_sales_rep.select("territory_id", "rep_id")
    per_rep = per_doc.join(d, "doctor_id").join(reps, "territory_id").groupBy("rep_id").agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"))
    total = F.col("total_revenue")
    rate = (F.when(total > F.lit(high), F.lit(high_rate)).when(total > F.lit(low), F.lit(low_rate))
            .otherwise(F.lit(0.0)))
    bonus = F.round(total * rate.cast("decimal(10,4)"), 2).cast(MONEY)
    return per_rep.select("rep_id", "total_revenue", bonus.alias("incentive_bonus"))


TOP_DOCTORS_SQL = view_sql("""
, s AS (
  SELECT CAST(rank() OVER (ORDER BY k.ttm_revenue DESC) AS INTEGER) AS rank_in_scope, k.doctor_id, d.doctor_name,
         k.specialty, k.region_name, k.ttm_revenue, k.ttm_units,
         CAST(ntile(10) OVER (ORDER BY k.ttm_revenue DESC, k.doctor_id) AS INTEGER) AS decile
  FROM doctor_kpi k JOIN c_doctor d ON d.doctor_id = k.doctor_id)
SELECT * FROM s WHERE rank_in_scope <= 20""")

TOP_HOSPITALS_SQL = view_sql("""
, ph AS (
  SELECT d.hospital_id, COUNT(DISTINCT d.doctor_id) AS affiliated_doctors, SUM(k.ttm_revenue) AS ttm_revenue
  FROM c_doctor d LEFT JOIN doctor_kpi k ON k.doctor_id = d.doctor_id
  WHERE d.hospital_id IS NOT NULL GROUP BY d.hospital_id)
SELECT h.hospital_id, h.hospital_name, h.hospital_type, r.region_name, h.bed_count,
       CAST(COALESCE(ph.affiliated_doctors, 0) AS BIGINT) AS affiliated_doctors,
       CAST(COALESCE(ph.ttm_revenue, 0) AS DECIMAL(24,2)) AS ttm_revenue
FROM dim_hospital h JOIN dim_territory t ON t.territory_id = h.territory_id
JOIN dim_region r ON r.region_id = t.region_id LEFT JOIN ph ON ph.hospital_id = h.hospital_id
ORDER BY COALESCE(ph.ttm_revenue, 0) DESC, h.hospital_id LIMIT 20""")

UNDERSERVED_TERRITORIES_SQL = view_sql("""
SELECT territory_id, region_name, zone_name, rep_name, n_doctors, coverage_pct, total_panel, ttm_revenue
FROM territory_kpi WHERE total_panel > (SELECT quantile_cont(total_panel, 0.5) FROM territory_kpi)
ORDER BY coverage_pct, total_panel DESC, territory_id LIMIT 20""")

DATA_SUMMARY_SQL = view_sql("""
SELECT (SELECT COUNT(*) FROM dim_doctor) AS doctors, COUNT(*) AS rx_rows,
       round(SUM(revenue) / 10000000, 0)::DOUBLE AS revenue_cr FROM c_rx""")

REP_INCENTIVES_SQL = view_sql("""
, pr AS (
  SELECT s.rep_id, CAST(SUM(x.revenue) AS DECIMAL(24,2)) AS total_revenue
  FROM c_rx x JOIN c_doctor d ON d.doctor_id = x.doctor_id JOIN dim_sales_rep s ON s.territory_id = d.territory_id
  GROUP BY s.rep_id)
SELECT rep_id, total_revenue,
       CAST(round(total_revenue * CASE WHEN total_revenue > 500000 THEN 0.05
                                       WHEN total_revenue > 200000 THEN 0.02 ELSE 0 END, 2) AS DECIMAL(24,2))
         AS incentive_bonus
FROM pr""")
