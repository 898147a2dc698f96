"""The semantic KPI views every report reads: geography, enriched Rx and the KPI tables.

Each fact is aggregated to the grain it is needed at (usually the doctor)
before it meets a dimension or another fact; two facts are never joined row
to row, which would multiply each one's sums by the other's row count.
Fixed-size catalogue tables (products, therapeutic areas, campaigns, the
calendar) are broadcast; entity tables (doctors, territories, regions) are left
to the optimizer, which broadcasts them only under its size threshold.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import build_calendar, in_period, period_flags
from fieldkpi.functions.stats import ratio
from fieldkpi.operators.clean import CLEANED_STAR_SQL
from fieldkpi.settings import MARGIN_PER_CONVERSION
from fieldkpi.sources.tables import Star

MONEY = "decimal(24,2)"
MARGIN_SUM = "decimal(32,2)"


def exact_round(num: Column, den: Column, digits: int, scale: int = 1, kind: str = "decimal(30,6)") -> Column:
    """round(scale x num / den, digits) half up, as a double; NULL on 0.

    ``kind`` is a decimal type that holds both numbers exactly.

    The quotient's last digit is decided by the remainder, so a value just under a half
    is not first rounded up to it.
    """
    n = F.abs(num.cast(kind)) * F.lit(scale * 10 ** digits)
    d = F.nullif(F.abs(den.cast(kind)), F.lit(0))
    whole = F.round(F.try_divide(n - n % d, d))
    rounded = (whole + F.when((n % d) * 2 >= d, 1).otherwise(0)) / F.lit(float(10 ** digits))
    return F.when((num < 0) != (den < 0), -rounded).otherwise(rounded)


def exact_share_change(part: Column, whole: Column, part_before: Column, whole_before: Column, digits: int = 1) -> Column:
    """Percentage points between two shares, rounded once; NULL if either has a zero whole. Amounts have up to two decimals."""
    part, whole, part_before, whole_before = ((x * 100).cast("decimal(18,0)") for x in (part, whole, part_before, whole_before))
    return exact_round(part * whole_before - part_before * whole, whole * whole_before, digits, 100, "decimal(38,0)")


def money_round(amount: Column, unit: float, digits: int) -> Column:
    """An amount divided by a unit (1e5 lakh, 1e7 crore) and rounded half up, as a double."""
    return F.round(amount.cast("decimal(28,2)") * F.lit(1 / Decimal(int(unit))), digits).cast("double")


def calendar(star: Star) -> DataFrame:
    return build_calendar(star.spark, star.calendar)


def periods(star: Star) -> DataFrame:
    """Closed months tagged TTM / PY."""
    return period_flags(calendar(star))


def doctor_geo(star: Star) -> DataFrame:
    """Doctor -> territory -> region -> zone; doctors without both parents are absent."""
    d = star.dim_doctor.select("doctor_id", "territory_id")
    t = star.dim_territory.select("territory_id", "region_id")
    r = star.dim_region.select("region_id", "region_name", "zone_id", "zone_name")
    return d.join(t, "territory_id").join(r, "region_id").select(
        "doctor_id", "territory_id", "region_id", "region_name", "zone_id", "zone_name")


def rx_enriched(star: Star) -> DataFrame:
    """Rx rows with product, doctor, geography and calendar attributes and exact margin."""
    p = star.dim_product.select("product_id", "brand_name", "ta_id", "lifecycle_stage", "unit_price",
                                "cost_per_unit")
    # Doctor attributes and geography are joined on the dimension side first, so the fact meets one table.
    d = star.dim_doctor.select("doctor_id", "specialty", "kol_flag").join(doctor_geo(star), "doctor_id")
    m = calendar(star).select("month_id", "year", "quarter", "month_num", "fiscal_year")
    rx = (star.fact_prescriptions
          .join(p, "product_id")
          .join(d, "doctor_id")
          .join(m, "month_id"))
    margin = (F.col("units_prescribed") * (F.col("unit_price") - F.col("cost_per_unit"))).cast("decimal(22,2)")
    return rx.select(
        "doctor_id", "product_id", "month_id", "units_prescribed", "revenue", "new_patient_count",
        margin.alias("margin"), "brand_name", "ta_id", "lifecycle_stage", "specialty", "kol_flag",
        "territory_id", "region_id", "region_name", "zone_id", "zone_name",
        "year", "quarter", "month_num", "fiscal_year")


def rx_by_doctor(star: Star, months: list[int]) -> DataFrame:
    """Revenue, units and new patients per doctor over the given months (doctors with rows only)."""
    return (star.fact_prescriptions.filter(in_period(months))
            .groupBy("doctor_id")
            .agg(F.sum("revenue").alias("revenue"), F.sum("units_prescribed").alias("units"),
                 F.sum("new_patient_count").alias("new_patients")))


def calls_by_doctor(star: Star, months: list[int] | None = None) -> DataFrame:
    """Calls made per doctor, whichever rep logged them, and whether any call row had a call."""
    c = star.fact_sales_calls
    if months is not None:
        c = c.filter(in_period(months))
    return c.groupBy("doctor_id").agg(
        F.sum("calls_made").alias("calls"), F.max(F.col("calls_made") > 0).alias("covered"))


def doctor_kpi(star: Star) -> DataFrame:
    """Every doctor of doctor_geo with zero-filled TTM revenue, units, new patients and calls.

    ``rx_per_call`` is NULL without TTM calls and also without TTM Rx rows.
    """
    ttm = star.calendar.ttm
    rx = rx_by_doctor(star, ttm)
    cl = calls_by_doctor(star, ttm).select("doctor_id", "calls")
    d = star.dim_doctor.select("doctor_id", "specialty", "kol_flag", "patient_panel_size")
    g = doctor_geo(star).select("doctor_id", "region_id", "region_name", "zone_name")
    out = d.join(g, "doctor_id").join(rx, "doctor_id", "left").join(cl, "doctor_id", "left")
    ttm_calls = F.coalesce(F.col("calls"), F.lit(0)).cast("long")
    return out.select(
        "doctor_id", "specialty", "kol_flag", "patient_panel_size", "region_id", "region_name", "zone_name",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("ttm_revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("ttm_units"),
        F.coalesce(F.col("new_patients"), F.lit(0)).cast("long").alias("ttm_new_patients"),
        ttm_calls.alias("ttm_calls"),
        F.when(F.col("units").isNotNull() & (ttm_calls > 0),
               exact_round(F.col("units"), ttm_calls, 2)).alias("rx_per_call"),
    )


def doctor_summary(star: Star) -> DataFrame:
    """Every dim_doctor row with zero-filled TTM units, revenue and calls; geography may be NULL."""
    ttm = star.calendar.ttm
    rx = rx_by_doctor(star, ttm)
    cl = calls_by_doctor(star, ttm).select("doctor_id", "calls")
    t = star.dim_territory.select("territory_id", "region_id")
    r = star.dim_region.select("region_id", "zone_name")
    geo = t.join(r, "region_id")
    d = star.dim_doctor.select("doctor_id", "specialty", "patient_panel_size", "territory_id")
    out = (d.join(geo, "territory_id", "left").join(rx, "doctor_id", "left").join(cl, "doctor_id", "left"))
    return out.select(
        "doctor_id", "specialty", "patient_panel_size", "territory_id", "region_id", "zone_name",
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("ttm_units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("ttm_revenue"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("ttm_calls"),
    )


def territory_doctors(star: Star) -> DataFrame:
    """Per territory: doctors, panel, covered doctors, all-history calls and TTM revenue.

    Calls and Rx are summed per doctor first, then rolled up through the doctor's territory.
    """
    cl = calls_by_doctor(star)
    rx = rx_by_doctor(star, star.calendar.ttm).select("doctor_id", F.col("revenue").alias("ttm_rev"))
    d = star.dim_doctor.select("doctor_id", "territory_id", "patient_panel_size")
    per_doc = d.join(cl, "doctor_id", "left").join(rx, "doctor_id", "left")
    return per_doc.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("n_doctors"),
        F.sum("patient_panel_size").cast("long").alias("total_panel"),
        F.count_if(F.coalesce(F.col("covered"), F.lit(False))).alias("doctors_covered"),
        F.sum(F.coalesce(F.col("calls"), F.lit(0))).cast("long").alias("total_calls"),
        F.sum("ttm_rev").alias("ttm_revenue"),
    )


def territory_kpi(star: Star) -> DataFrame:
    """Every territory whose region exists: rep, doctors, panel, coverage, calls, TTM revenue."""
    t = star.dim_territory.select("territory_id", "region_id", "city", "urbanicity_tier")
    r = star.dim_region.select("region_id", "region_name", "zone_name")
    reps = star.dim_sales_rep.select("territory_id", "rep_id", "rep_name", "experience_years",
                                     "employment_status")
    docs = territory_doctors(star)
    out = t.join(r, "region_id").join(reps, "territory_id", "left").join(docs, "territory_id", "left")
    return out.select(
        "territory_id", "region_id", "region_name", "zone_name", "city", "urbanicity_tier",
        "rep_id", "rep_name", "experience_years", "employment_status", "n_doctors", "total_panel",
        F.coalesce(F.col("doctors_covered"), F.lit(0)).cast("long").alias("doctors_covered"),
        exact_round(F.col("doctors_covered"), F.col("n_doctors"), 1, 100).alias("coverage_pct"),
        F.coalesce(F.col("total_calls"), F.lit(0)).cast("long").alias("total_calls"),
        F.coalesce(F.col("ttm_revenue"), F.lit(0)).cast(MONEY).alias("ttm_revenue"),
    )


def rx_bands_by_product(star: Star) -> DataFrame:
    """TTM and PY revenue and units per product in one pass of the Rx fact."""
    ttm, py = star.calendar.ttm, star.calendar.py
    m = F.col("month_id")
    return (star.fact_prescriptions.filter(in_period(ttm + py)).groupBy("product_id").agg(
        F.sum(F.when(m.isin(ttm), F.col("revenue"))).alias("ttm_revenue"),
        F.sum(F.when(m.isin(py), F.col("revenue"))).alias("py_revenue"),
        F.sum(F.when(m.isin(ttm), F.col("units_prescribed"))).alias("ttm_units"),
        F.sum(F.when(m.isin(py), F.col("units_prescribed"))).alias("py_units"),
    ))


def product_performance(star: Star) -> DataFrame:
    """Every product whose TA exists: TTM/PY revenue, TTM units and margin, YoY growth (1 dp)."""
    p = star.dim_product.select("product_id", "ta_id", "brand_name", "molecule", "lifecycle_stage",
                                "unit_price", "cost_per_unit")
    ta = star.dim_therapeutic_area.select("ta_id", "ta_name")
    out = p.join(ta, "ta_id").join(rx_bands_by_product(star), "product_id", "left")
    margin = (F.col("ttm_units").cast("decimal(20,0)") * (F.col("unit_price") - F.col("cost_per_unit")))
    growth = F.when(F.col("py_revenue") != 0,
                    exact_round(F.col("ttm_revenue") - F.col("py_revenue"), F.col("py_revenue"), 1, 100))
    return out.select(
        "product_id", "brand_name", "molecule", "ta_name", "lifecycle_stage",
        F.col("ttm_revenue").cast(MONEY).alias("ttm_revenue"),
        F.col("py_revenue").cast(MONEY).alias("py_revenue"),
        F.col("ttm_units").cast("long").alias("ttm_units"),
        margin.cast(MARGIN_SUM).alias("ttm_margin"),
        growth.alias("yoy_growth_pct"),
    )


def units_by_doctor_ta(star: Star, months: list[int]) -> DataFrame:
    """Our units per (doctor, product's TA) over the months; products without a match drop out."""
    p = star.dim_product.select("product_id", "ta_id")
    return (star.fact_prescriptions.filter(in_period(months))
            .join(p, "product_id")
            .groupBy("doctor_id", "ta_id")
            .agg(F.sum("units_prescribed").alias("our_units"), F.sum("revenue").alias("our_revenue")))


def competitor_by_doctor_ta(star: Star, months: list[int]) -> DataFrame:
    return (star.fact_competitor_rx.filter(in_period(months))
            .groupBy("doctor_id", "ta_id").agg(F.sum("competitor_units").alias("competitor_units")))


def region_market_share(star: Star) -> DataFrame:
    """TTM unit share per (region, TA) with our units; competitor-only cells are absent."""
    ttm = star.calendar.ttm
    geo = doctor_geo(star).select("doctor_id", "region_id", "region_name", "zone_name")
    ours = units_by_doctor_ta(star, ttm).join(geo, "doctor_id").groupBy(
        "region_id", "region_name", "zone_name", "ta_id").agg(F.sum("our_units").alias("our_units"))
    comp = competitor_by_doctor_ta(star, ttm).join(geo.select("doctor_id", "region_id"), "doctor_id") \
        .groupBy("region_id", "ta_id").agg(F.sum("competitor_units").alias("competitor_units"))
    ta = star.dim_therapeutic_area.select("ta_id", "ta_name")
    out = ours.join(comp, ["region_id", "ta_id"], "left").join(ta, "ta_id")
    our_u = F.col("our_units").cast("long")
    comp_u = F.coalesce(F.col("competitor_units"), F.lit(0)).cast("long")
    return out.select(
        "region_id", "region_name", "zone_name", "ta_id", "ta_name",
        our_u.alias("our_units"), comp_u.alias("competitor_units"),
        exact_round(our_u, our_u + comp_u, 1, 100).alias("market_share_pct"),
    )


def spend_by_channel(star: Star, months: list[int] | None = None) -> DataFrame:
    """Spend, leads and conversions per channel of spend rows with a matching campaign."""
    s = star.fact_marketing_spend
    if months is not None:
        s = s.filter(in_period(months))
    c = star.dim_campaign.select("campaign_id", "channel")
    return s.join(c, "campaign_id").groupBy("channel").agg(
        F.sum("spend").alias("spend"), F.sum("leads").cast("long").alias("leads"),
        F.sum("conversions").cast("long").alias("conversions"))


def marketing_roi(star: Star, margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """Per channel, all history: spend, leads, conversions, gross ROI, cost per conversion, budget share."""
    ch = spend_by_channel(star)
    # One row per channel: a whole-table window gives the total budget in the same pass.
    total = F.sum("spend").over(Window.partitionBy())
    return ch.select(
        "channel",
        F.col("spend").cast(MONEY).alias("total_spend"),
        F.col("leads").alias("total_leads"),
        F.col("conversions").alias("total_conversions"),
        exact_round(F.col("conversions") * F.lit(margin), F.col("spend"), 2).alias("roi"),
        exact_round(F.col("spend"), F.col("conversions"), 0).alias("cost_per_conversion"),
        exact_round(F.col("spend"), total, 1, 100).alias("budget_share_pct"),
    )


def rx_by_month(star: Star) -> DataFrame:
    return star.fact_prescriptions.groupBy("month_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("units_prescribed").alias("units"),
        F.sum("new_patient_count").alias("new_patients"))


def monthly_portfolio(star: Star) -> DataFrame:
    """Every closed calendar month with zero-filled revenue, units and new patients."""
    cal = calendar(star).filter(~F.col("is_forecast"))
    out = cal.join(rx_by_month(star), "month_id", "left")
    return out.select(
        "month_id", "month_date", "year", "quarter", "fiscal_year",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.col("new_patients"), F.lit(0)).cast("long").alias("new_patients"),
    )



# The KPI views as DuckDB common table expressions over the cleaned tables of
# CLEANED_STAR_SQL; the SQL twins of the queries build on them.
KPI_VIEWS_SQL = r"""
doctor_geo AS (
  SELECT d.doctor_id, d.territory_id, t.region_id, r.region_name, r.zone_id, r.zone_name
  FROM c_doctor d JOIN dim_territory t ON t.territory_id = d.territory_id
  JOIN dim_region r ON r.region_id = t.region_id),
rx_enriched AS (
  SELECT x.doctor_id, x.product_id, x.month_id, x.units_prescribed, x.revenue, x.new_patient_count,
         CAST(x.units_prescribed * (p.unit_price - p.cost_per_unit) AS DECIMAL(22,2)) AS margin,
         p.brand_name, p.ta_id, p.lifecycle_stage, d.specialty, d.kol_flag,
         g.territory_id, g.region_id, g.region_name, g.zone_id, g.zone_name,
         m.year, m.quarter, m.month_num, m.fiscal_year
  FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id
  JOIN c_doctor d ON d.doctor_id = x.doctor_id
  JOIN doctor_geo g ON g.doctor_id = x.doctor_id
  JOIN cal m ON m.month_id = x.month_id),
rx_ttm_doc AS (
  SELECT doctor_id, SUM(revenue) AS revenue, SUM(units_prescribed) AS units, SUM(new_patient_count) AS new_patients
  FROM c_rx WHERE month_id IN (SELECT month_id FROM ttm) GROUP BY doctor_id),
calls_ttm_doc AS (
  SELECT doctor_id, SUM(calls_made) AS calls FROM c_calls
  WHERE month_id IN (SELECT month_id FROM ttm) GROUP BY doctor_id),
doctor_kpi AS (
  SELECT d.doctor_id, d.specialty, d.kol_flag, d.patient_panel_size, g.region_id, g.region_name, g.zone_name,
         CAST(COALESCE(rx.revenue, 0) AS DECIMAL(24,2)) AS ttm_revenue,
         CAST(COALESCE(rx.units, 0) AS BIGINT) AS ttm_units,
         CAST(COALESCE(rx.new_patients, 0) AS BIGINT) AS ttm_new_patients,
         CAST(COALESCE(cl.calls, 0) AS BIGINT) AS ttm_calls,
         CASE WHEN rx.units IS NOT NULL AND COALESCE(cl.calls, 0) > 0
              THEN ((200 * rx.units + cl.calls) // (2 * cl.calls)) / 100.0 END AS rx_per_call
  FROM c_doctor d JOIN doctor_geo g ON g.doctor_id = d.doctor_id
  LEFT JOIN rx_ttm_doc rx ON rx.doctor_id = d.doctor_id
  LEFT JOIN calls_ttm_doc cl ON cl.doctor_id = d.doctor_id),
doctor_summary AS (
  SELECT d.doctor_id, d.specialty, d.patient_panel_size, d.territory_id, tr.region_id, tr.zone_name,
         CAST(COALESCE(rx.units, 0) AS BIGINT) AS ttm_units,
         CAST(COALESCE(rx.revenue, 0) AS DECIMAL(24,2)) AS ttm_revenue,
         CAST(COALESCE(cl.calls, 0) AS BIGINT) AS ttm_calls
  FROM c_doctor d
  LEFT JOIN (SELECT t.territory_id, t.region_id, r.zone_name FROM dim_territory t
             JOIN dim_region r ON r.region_id = t.region_id) tr ON tr.territory_id = d.territory_id
  LEFT JOIN rx_ttm_doc rx ON rx.doctor_id = d.doctor_id
  LEFT JOIN calls_ttm_doc cl ON cl.doctor_id = d.doctor_id),
calls_all_doc AS (
  SELECT doctor_id, SUM(calls_made) AS calls, bool_or(calls_made > 0) AS covered
  FROM c_calls GROUP BY doctor_id),
territory_docs AS (
  SELECT d.territory_id, COUNT(*) AS n_doctors, SUM(d.patient_panel_size) AS total_panel,
         COUNT(*) FILTER (WHERE cl.covered) AS doctors_covered,
         SUM(COALESCE(cl.calls, 0)) AS total_calls, SUM(rx.revenue) AS ttm_revenue
  FROM c_doctor d LEFT JOIN calls_all_doc cl ON cl.doctor_id = d.doctor_id
  LEFT JOIN rx_ttm_doc rx ON rx.doctor_id = d.doctor_id
  GROUP BY d.territory_id),
territory_kpi AS (
  SELECT t.territory_id, t.region_id, r.region_name, r.zone_name, t.city, t.urbanicity_tier,
         s.rep_id, s.rep_name, s.experience_years, s.employment_status,
         CAST(td.n_doctors AS BIGINT) AS n_doctors, CAST(td.total_panel AS BIGINT) AS total_panel,
         CAST(COALESCE(td.doctors_covered, 0) AS BIGINT) AS doctors_covered,
         round(100.0 * td.doctors_covered / td.n_doctors, 1) AS coverage_pct,
         CAST(COALESCE(td.total_calls, 0) AS BIGINT) AS total_calls,
         CAST(COALESCE(td.ttm_revenue, 0) AS DECIMAL(24,2)) AS ttm_revenue
  FROM dim_territory t JOIN dim_region r ON r.region_id = t.region_id
  LEFT JOIN dim_sales_rep s ON s.territory_id = t.territory_id
  LEFT JOIN territory_docs td ON td.territory_id = t.territory_id),
product_bands AS (
  SELECT product_id,
         SUM(revenue) FILTER (WHERE month_id BETWEEN 202401 AND 202412) AS ttm_revenue,
         SUM(revenue) FILTER (WHERE month_id BETWEEN 202301 AND 202312) AS py_revenue,
         SUM(units_prescribed) FILTER (WHERE month_id BETWEEN 202401 AND 202412) AS ttm_units,
         SUM(units_prescribed) FILTER (WHERE month_id BETWEEN 202301 AND 202312) AS py_units
  FROM c_rx GROUP BY product_id),
product_performance AS (
  SELECT p.product_id, p.brand_name, p.molecule, ta.ta_name, p.lifecycle_stage,
         CAST(b.ttm_revenue AS DECIMAL(24,2)) AS ttm_revenue, CAST(b.py_revenue AS DECIMAL(24,2)) AS py_revenue,
         CAST(b.ttm_units AS BIGINT) AS ttm_units,
         CAST(b.ttm_units * (p.unit_price - p.cost_per_unit) AS DECIMAL(32,2)) AS ttm_margin,
         CASE WHEN b.py_revenue <> 0
              THEN round(100 * (b.ttm_revenue - b.py_revenue)::DOUBLE / b.py_revenue::DOUBLE, 1) END AS yoy_growth_pct
  FROM dim_product p JOIN dim_therapeutic_area ta ON ta.ta_id = p.ta_id
  LEFT JOIN product_bands b ON b.product_id = p.product_id),
region_market_share AS (
  WITH ours AS (
    SELECT g.region_id, g.region_name, g.zone_name, p.ta_id, SUM(x.units_prescribed) AS our_units
    FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id
    JOIN doctor_geo g ON g.doctor_id = x.doctor_id
    WHERE x.month_id BETWEEN 202401 AND 202412
    GROUP BY 1, 2, 3, 4),
  comp AS (
    SELECT g.region_id, c.ta_id, SUM(c.competitor_units) AS competitor_units
    FROM c_comp c JOIN doctor_geo g ON g.doctor_id = c.doctor_id
    WHERE c.month_id BETWEEN 202401 AND 202412
    GROUP BY 1, 2)
  SELECT o.region_id, o.region_name, o.zone_name, o.ta_id, ta.ta_name,
         CAST(o.our_units AS BIGINT) AS our_units, CAST(COALESCE(c.competitor_units, 0) AS BIGINT) AS competitor_units,
         round(100.0 * o.our_units / NULLIF(o.our_units + COALESCE(c.competitor_units, 0), 0), 1) AS market_share_pct
  FROM ours o LEFT JOIN comp c ON c.region_id = o.region_id AND c.ta_id = o.ta_id
  JOIN dim_therapeutic_area ta ON ta.ta_id = o.ta_id),
channel_all AS (
  SELECT c.channel, SUM(s.spend) AS spend, SUM(s.leads) AS leads, SUM(s.conversions) AS conversions
  FROM c_spend s JOIN dim_campaign c ON c.campaign_id = s.campaign_id GROUP BY c.channel),
marketing_roi AS (
  SELECT channel, CAST(spend AS DECIMAL(24,2)) AS total_spend, CAST(leads AS BIGINT) AS total_leads,
         CAST(conversions AS BIGINT) AS total_conversions,
         round(conversions * 5000.0 / NULLIF(spend::DOUBLE, 0), 2) AS roi,
         round(spend::DOUBLE / NULLIF(conversions, 0), 0) AS cost_per_conversion,
         round(100.0 * spend::DOUBLE / SUM(spend::DOUBLE) OVER (), 1) AS budget_share_pct
  FROM channel_all),
monthly_portfolio AS (
  SELECT m.month_id, m.month_date, m.year, m.quarter, m.fiscal_year,
         CAST(COALESCE(x.revenue, 0) AS DECIMAL(24,2)) AS revenue,
         CAST(COALESCE(x.units, 0) AS BIGINT) AS units, CAST(COALESCE(x.new_patients, 0) AS BIGINT) AS new_patients
  FROM cal m LEFT JOIN (
    SELECT month_id, SUM(revenue) AS revenue, SUM(units_prescribed) AS units, SUM(new_patient_count) AS new_patients
    FROM c_rx GROUP BY month_id) x ON x.month_id = m.month_id)
"""


def view_sql(select: str) -> str:
    """A full DuckDB statement: the cleaned tables and KPI views as CTEs, then ``select``.

    ``select`` may begin with further CTEs (starting with a comma) before its SELECT.
    """
    return "WITH " + CLEANED_STAR_SQL + "," + KPI_VIEWS_SQL + select


DOCTOR_GEO_SQL = view_sql("SELECT * FROM doctor_geo")
RX_ENRICHED_SQL = view_sql("SELECT * FROM rx_enriched")
DOCTOR_KPI_SQL = view_sql("SELECT * FROM doctor_kpi")
DOCTOR_SUMMARY_SQL = view_sql("SELECT * FROM doctor_summary")
TERRITORY_KPI_SQL = view_sql("SELECT * FROM territory_kpi")
PRODUCT_PERFORMANCE_SQL = view_sql("SELECT * FROM product_performance")
REGION_MARKET_SHARE_SQL = view_sql("SELECT * FROM region_market_share")
MARKETING_ROI_SQL = view_sql("SELECT * FROM marketing_roi")
MONTHLY_PORTFOLIO_SQL = view_sql("SELECT * FROM monthly_portfolio")
