"""The diagnostic study: trend, brand growth, lifecycle mix, concentration,
effort against potential, coverage and channel economics, share erosion, and
the headline KPIs that summarise them.

Each diagnostic returns the numbers behind one chart as a DataFrame; nothing
is drawn. Scalars such as thresholds stay inside the plan as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import in_period
from fieldkpi.functions import ranking
from fieldkpi.functions.stats import pct, ratio, safe_corr
from fieldkpi.operators import views
from fieldkpi.operators.views import MONEY, view_sql
from fieldkpi.settings import (
    CRORE,
    LIFECYCLE_STAGES,
    MARGIN_PER_CONVERSION,
    PRESSURED_TAS,
    PRESSURED_ZONES,
)
from fieldkpi.sources.tables import Star, durable


def crore(amount: Column) -> Column:
    return amount.cast("double") / F.lit(CRORE)


def revenue_trend(star: Star) -> DataFrame:
    """Monthly revenue in crore (NULL for an empty month) and a full-window 3-month mean."""
    months = views.calendar(star).filter(~F.col("is_forecast")).select("month_id")
    per_month = star.fact_prescriptions.groupBy("month_id").agg(F.sum("revenue").alias("revenue"))
    out = months.join(per_month, "month_id", "left").withColumn("revenue_cr", crore(F.col("revenue")))
    w = Window.orderBy("month_id").rowsBetween(-2, 0)
    ma = F.when(F.count("revenue_cr").over(w) == 3, F.avg("revenue_cr").over(w))
    return out.select("month_id", "revenue_cr", ma.alias("ma3"))


def brand_growth(star: Star) -> DataFrame:
    """YoY revenue growth per (brand, lifecycle stage) with the best and worst grower flagged."""
    cal = star.calendar
    m = F.col("month_id")
    p = star.dim_product.select("product_id", "brand_name", "lifecycle_stage")
    g = (star.fact_prescriptions.filter(in_period(cal.ttm + cal.py)).join(p, "product_id")
         .groupBy("brand_name", "lifecycle_stage").agg(
             F.sum(F.when(m.isin(cal.ttm), F.col("revenue"))).alias("ttm"),
             F.sum(F.when(m.isin(cal.py), F.col("revenue"))).alias("py")))
    g = g.withColumn("yoy_pct", F.when(F.col("py") != 0, pct(F.col("ttm") - F.col("py"), F.col("py"))))
    # Brands form a fixed-size catalogue, so whole-table windows stay small.
    best = F.row_number().over(Window.orderBy(F.col("yoy_pct").desc_nulls_last(), "brand_name", "lifecycle_stage"))
    worst = F.row_number().over(Window.orderBy(F.col("yoy_pct").asc_nulls_last(), "brand_name", "lifecycle_stage"))
    has = F.col("yoy_pct").isNotNull()
    return g.select("brand_name", "lifecycle_stage", "yoy_pct",
                    (has & (best == 1)).alias("is_best"), (has & (worst == 1)).alias("is_worst"))


def lifecycle_mix(star: Star, stages: tuple[str, ...] = LIFECYCLE_STAGES) -> DataFrame:
    """Monthly revenue in crore per lifecycle stage; 0 for an absent stage, all NULL for an empty month."""
    months = views.calendar(star).filter(~F.col("is_forecast")).select("month_id")
    p = star.dim_product.select("product_id", "lifecycle_stage")
    per_month = star.fact_prescriptions.join(p, "product_id").groupBy("month_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("lifecycle_stage") == s, F.col("revenue"))), F.lit(0))
          .alias(s.lower()) for s in stages])
    out = months.join(per_month, "month_id", "left")
    return out.select("month_id", *[crore(F.col(s.lower())).alias(f"{s.lower()}_cr") for s in stages])


def revenue_concentration(star: Star, top: float = 0.2) -> DataFrame:
    """Cumulative % of doctors against cumulative % of TTM revenue; the top-``top`` headline row."""
    ds = views.doctor_summary(star).select("doctor_id", "ttm_revenue")
    o = ranking.ordered(ds, [F.col("ttm_revenue").desc(), F.col("doctor_id").asc()], running=["ttm_revenue"])
    total = F.col("total_ttm_revenue")
    n = F.col("group_rows")
    return o.select(
        "doctor_id", F.col("position"),
        (F.col("position").cast("double") / n * 100).alias("cum_doctor_pct"),
        pct(F.col("running_ttm_revenue"), total).alias("cum_revenue_pct"),
        (F.col("position") == F.floor(n * F.lit(top)) + 1).alias("is_headline"))


def white_space_doctors(star: Star) -> DataFrame:
    """Doctors above the median panel with TTM calls below the first quartile, and their share."""
    ds = durable(views.doctor_summary(star))
    th = ranking.percentiles_of(ds, {"pan_med": ("patient_panel_size", 0.5), "call_q1": ("ttm_calls", 0.25)})
    pan_med, call_q1 = th.select("pan_med").scalar(), th.select("call_q1").scalar()
    high = F.col("patient_panel_size") > pan_med
    ws = high & (F.col("ttm_calls") < call_q1)
    counts = ds.agg(F.count_if(ws).alias("ws"), F.count_if(high).alias("high"))
    share = counts.select(pct(F.col("ws"), F.col("high"))).scalar()
    return ds.filter(ws).select("doctor_id", "patient_panel_size", "ttm_calls", "ttm_units",
                                share.alias("ws_share_pct"))


def effort_corr_ttm(star: Star) -> DataFrame:
    """Correlation of TTM calls with TTM units and with patient panel across all doctors."""
    ds = views.doctor_summary(star)
    return ds.agg(safe_corr("ttm_calls", "ttm_units").alias("corr_rx"),
                  safe_corr("ttm_calls", "patient_panel_size").alias("corr_panel"))


def spread_deciles(df: DataFrame, calls: str, units: str) -> DataFrame:
    """Per-decile units, calls, mean calls and units per call, deciles spread over the call rank."""
    o = ranking.ordered(df.select("doctor_id", calls, units), [F.col(calls).asc(), F.col("doctor_id").asc()])
    dec = o.withColumn("decile", ranking.spread_decile(10))
    per = dec.groupBy("decile").agg(
        F.sum(units).cast("long").alias("units"), F.sum(calls).cast("long").alias("calls"),
        F.avg(calls).alias("avg_calls"))
    return per.withColumn("rx_per_call", F.col("units").cast("double") / F.greatest(F.col("calls"), F.lit(1)))


def call_diminishing_returns(star: Star) -> DataFrame:
    """TTM units per call by spread call decile, with the means of deciles 1-3 and 8-10."""
    per = spread_deciles(views.doctor_summary(star), "ttm_calls", "ttm_units")
    means = per.agg(F.avg(F.when(F.col("decile") <= 3, F.col("rx_per_call"))).alias("low"),
                    F.avg(F.when(F.col("decile") >= 8, F.col("rx_per_call"))).alias("high"))
    return per.select("decile", "units", "calls", "avg_calls", "rx_per_call",
                      means.select("low").scalar().alias("low_mean"),
                      means.select("high").scalar().alias("high_mean"))


def territory_coverage_flags(star: Star) -> DataFrame:
    """Territories named by doctors: panel, doctors, TTM calls, coverage and under-served flags."""
    ds = views.doctor_summary(star).select("doctor_id", "territory_id", "patient_panel_size", "ttm_calls")
    cov = views.calls_by_doctor(star).select("doctor_id", "covered")
    terr = ds.join(cov, "doctor_id", "left").groupBy("territory_id").agg(
        F.sum("patient_panel_size").cast("long").alias("panel"), F.count(F.lit(1)).alias("n_doc"),
        F.sum("ttm_calls").cast("long").alias("calls"),
        F.count_if(F.coalesce(F.col("covered"), F.lit(False))).alias("covered"))
    terr = durable(terr.withColumn("coverage_pct", pct(F.col("covered"), F.col("n_doc"))))
    th = ranking.percentiles_of(terr, {"pan_med": ("panel", 0.5), "cov_q1": ("coverage_pct", 0.25)})
    pan_med, cov_q1 = th.select("pan_med").scalar(), th.select("cov_q1").scalar()
    high = F.coalesce(F.col("panel") > pan_med, F.lit(False))
    low = F.coalesce(F.col("coverage_pct") < cov_q1, F.lit(False))
    return terr.select("territory_id", "panel", "n_doc", "calls", F.col("covered").cast("long"), "coverage_pct",
                       high.alias("is_high_potential"), low.alias("is_low_coverage"),
                       (high & low).alias("underserved"))


def channel_economics(star: Star, margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """Per channel: unrounded ROI and budget share, a return band, and the blended ROI of all spend."""
    ch = views.spend_by_channel(star)
    total = F.sum("spend").over(Window.partitionBy())
    all_spend = star.fact_marketing_spend.agg(F.sum("conversions").alias("c"), F.sum("spend").alias("s"))
    blended = all_spend.select(ratio(F.col("c") * F.lit(margin), F.col("s"))).scalar()
    roi = ratio(F.col("conversions") * F.lit(margin), F.col("spend"))
    band = F.when(roi < 1, "below 1").when(roi > 2, "above 2").when(roi.isNotNull(), "between")
    return ch.select("channel", F.col("spend").cast(MONEY).alias("spend"), "conversions", roi.alias("roi"),
                     pct(F.col("spend"), total).alias("budget_share_pct"), band.alias("band"),
                     blended.alias("blended_roi"))


def pressured_cells(star: Star, months: list[int], zones=PRESSURED_ZONES, tas=PRESSURED_TAS) -> DataFrame:
    """Our and competitor units and our revenue per (doctor, TA, month), tagged pressured or not.

    Rows must reach doctor_geo and an existing TA (Rx through its product); the
    two facts are summed separately and only then placed side by side.
    """
    geo = views.doctor_geo(star).select("doctor_id", "zone_name")
    ta = star.dim_therapeutic_area.select("ta_id", "ta_name")
    p = star.dim_product.select("product_id", "ta_id")
    m = F.col("month_id").isin(months)
    ours = (star.fact_prescriptions.filter(m).join(p, "product_id")
            .groupBy("doctor_id", "ta_id", "month_id")
            .agg(F.sum("units_prescribed").alias("our"), F.sum("revenue").alias("rev"),
                 F.lit(None).cast("long").alias("comp")))
    comp = (star.fact_competitor_rx.filter(m).groupBy("doctor_id", "ta_id", "month_id")
            .agg(F.lit(None).cast("long").alias("our"), F.lit(None).cast(MONEY).alias("rev"),
                 F.sum("competitor_units").alias("comp")))
    both = ours.unionByName(comp).join(geo, "doctor_id").join(ta, "ta_id")
    flag = F.col("zone_name").isin(list(zones)) & F.col("ta_name").isin(list(tas))
    return both.withColumn("pressured", flag)


def share_trend(star: Star, zones=PRESSURED_ZONES, tas=PRESSURED_TAS) -> DataFrame:
    """Monthly unit share, pressured cells against the rest, with first- and last-6-month means."""
    cal = star.calendar
    cells = pressured_cells(star, cal.months(), zones, tas)
    per = cells.groupBy("month_id", "pressured").agg(F.sum("our").alias("our"), F.sum("comp").alias("comp"))
    grid = views.calendar(star).filter(~F.col("is_forecast")).select(
        "month_id", F.explode(F.array(F.lit(True), F.lit(False))).alias("pressured"))
    out = grid.join(per, ["month_id", "pressured"], "left")
    share = F.when(F.col("our").isNotNull() & F.col("comp").isNotNull(),
                   pct(F.col("our"), F.col("our") + F.col("comp")))
    out = out.withColumn("share_pct", share)
    w = Window.partitionBy("pressured")
    first6, last6 = cal.oldest(6), cal.newest(6)
    return out.select(
        "month_id", "pressured", "share_pct",
        F.avg(F.when(F.col("month_id").isin(first6), F.col("share_pct"))).over(w).alias("first6_mean"),
        F.avg(F.when(F.col("month_id").isin(last6), F.col("share_pct"))).over(w).alias("last6_mean"))


def headline_kpis(star: Star, margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """Five (metric, value) rows: TTM revenue in crore, YoY %, top-20% share, blended ROI, under-served count."""
    cal = star.calendar
    m = F.col("month_id")
    bands = star.fact_prescriptions.agg(
        F.sum(F.when(m.isin(cal.ttm), F.col("revenue"))).alias("ttm"),
        F.sum(F.when(m.isin(cal.py), F.col("revenue"))).alias("py"))
    b = bands.select(F.struct(crore(F.col("ttm")).alias("ttm_cr"),
                              pct(F.col("ttm") - F.col("py"), F.col("py")).alias("yoy")).alias("b")).select("b").scalar()
    ttm_cr, yoy = b.getField("ttm_cr"), b.getField("yoy")
    top20 = revenue_concentration(star).filter("is_headline").select(F.max("cum_revenue_pct")).scalar()
    spend = star.fact_marketing_spend.agg(F.sum("conversions").alias("c"), F.sum("spend").alias("s"))
    blended = spend.select(ratio(F.col("c") * F.lit(margin), F.col("s"))).scalar()
    under = territory_coverage_flags(star).select(F.count_if("underserved").cast("double")).scalar()
    metrics = [("ttm_revenue_cr", ttm_cr), ("yoy_pct", yoy), ("top20_share_pct", top20),
               ("blended_roi", blended), ("underserved_territories", under)]
    return bands.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in metrics])).alias("r")
    ).select("r.metric", "r.value")


REVENUE_TREND_SQL = view_sql("""
, mr AS (SELECT m.month_id, SUM(x.revenue)::DOUBLE / 1e7 AS revenue_cr
         FROM cal m LEFT JOIN c_rx x ON x.month_id = m.month_id GROUP BY m.month_id)
SELECT month_id, revenue_cr,
       CASE WHEN COUNT(revenue_cr) OVER w = 3 THEN AVG(revenue_cr) OVER w END AS ma3
FROM mr WINDOW w AS (ORDER BY month_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)""")

BRAND_GROWTH_SQL = view_sql("""
, g AS (
  SELECT p.brand_name, p.lifecycle_stage,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202401 AND 202412)::DOUBLE AS ttm,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202301 AND 202312)::DOUBLE AS py
  FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id
  WHERE x.month_id BETWEEN 202301 AND 202412 GROUP BY 1, 2),
y AS (SELECT brand_name, lifecycle_stage, CASE WHEN py <> 0 THEN 100 * (ttm - py) / py END AS yoy_pct FROM g)
SELECT brand_name, lifecycle_stage, yoy_pct,
       yoy_pct IS NOT NULL AND row_number() OVER (ORDER BY yoy_pct DESC NULLS LAST, brand_name, lifecycle_stage) = 1
         AS is_best,
       yoy_pct IS NOT NULL AND row_number() OVER (ORDER BY yoy_pct ASC NULLS LAST, brand_name, lifecycle_stage) = 1
         AS is_worst
FROM y""")

LIFECYCLE_MIX_SQL = view_sql("""
, pm AS (
  SELECT x.month_id,
         COALESCE(SUM(x.revenue) FILTER (WHERE p.lifecycle_stage = 'Decline'), 0)::DOUBLE AS d,
         COALESCE(SUM(x.revenue) FILTER (WHERE p.lifecycle_stage = 'Mature'), 0)::DOUBLE AS m,
         COALESCE(SUM(x.revenue) FILTER (WHERE p.lifecycle_stage = 'Growth'), 0)::DOUBLE AS g,
         COALESCE(SUM(x.revenue) FILTER (WHERE p.lifecycle_stage = 'Launch'), 0)::DOUBLE AS l
  FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id GROUP BY x.month_id)
SELECT c.month_id, d / 1e7 AS decline_cr, m / 1e7 AS mature_cr, g / 1e7 AS growth_cr, l / 1e7 AS launch_cr
FROM cal c LEFT JOIN pm ON pm.month_id = c.month_id""")

REVENUE_CONCENTRATION_SQL = view_sql("""
, o AS (
  SELECT doctor_id, row_number() OVER (ORDER BY ttm_revenue DESC, doctor_id) AS position,
         COUNT(*) OVER () AS n,
         SUM(ttm_revenue) OVER (ORDER BY ttm_revenue DESC, doctor_id ROWS UNBOUNDED PRECEDING)::DOUBLE AS run,
         SUM(ttm_revenue) OVER ()::DOUBLE AS total
  FROM doctor_summary)
SELECT doctor_id, position, 100.0 * position / n AS cum_doctor_pct, 100 * run / NULLIF(total, 0) AS cum_revenue_pct,
       position = floor(0.2 * n) + 1 AS is_headline
FROM o""")

WHITE_SPACE_DOCTORS_SQL = view_sql("""
, th AS (SELECT quantile_cont(patient_panel_size, 0.5) AS pm, quantile_cont(ttm_calls, 0.25) AS cq FROM doctor_summary),
f AS (SELECT s.*, s.patient_panel_size > th.pm AS high, s.patient_panel_size > th.pm AND s.ttm_calls < th.cq AS ws
      FROM doctor_summary s, th)
SELECT doctor_id, patient_panel_size, ttm_calls, ttm_units,
       100.0 * (SELECT COUNT(*) FROM f WHERE ws) / NULLIF((SELECT COUNT(*) FROM f WHERE high), 0) AS ws_share_pct
FROM f WHERE ws""")

EFFORT_CORR_TTM_SQL = view_sql("""
SELECT CASE WHEN stddev_samp(ttm_calls) > 0 AND stddev_samp(ttm_units) > 0 THEN corr(ttm_calls, ttm_units) END
         AS corr_rx,
       CASE WHEN stddev_samp(ttm_calls) > 0 AND stddev_samp(patient_panel_size) > 0
            THEN corr(ttm_calls, patient_panel_size) END AS corr_panel
FROM doctor_summary""")

CALL_DIMINISHING_RETURNS_SQL = view_sql("""
, r AS (SELECT *, row_number() OVER (ORDER BY ttm_calls, doctor_id) AS rk, COUNT(*) OVER () AS n FROM doctor_summary),
d AS (SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(10.0 * (rk - 1) / (n - 1)) AS INTEGER)) END AS decile
      FROM r),
p AS (SELECT decile, SUM(ttm_units) AS units, SUM(ttm_calls) AS calls, AVG(ttm_calls) AS avg_calls,
             SUM(ttm_units)::DOUBLE / greatest(SUM(ttm_calls), 1) AS rx_per_call FROM d GROUP BY decile)
SELECT CAST(decile AS INTEGER) AS decile, CAST(units AS BIGINT) AS units, CAST(calls AS BIGINT) AS calls,
       avg_calls, rx_per_call,
       (SELECT AVG(rx_per_call) FROM p WHERE decile <= 3) AS low_mean,
       (SELECT AVG(rx_per_call) FROM p WHERE decile >= 8) AS high_mean
FROM p""")

TERRITORY_COVERAGE_FLAGS_SQL = view_sql("""
, t AS (
  SELECT s.territory_id, CAST(SUM(s.patient_panel_size) AS BIGINT) AS panel, COUNT(*) AS n_doc,
         CAST(SUM(s.ttm_calls) AS BIGINT) AS calls, CAST(COUNT(*) FILTER (WHERE c.covered) AS BIGINT) AS covered
  FROM doctor_summary s LEFT JOIN calls_all_doc c ON c.doctor_id = s.doctor_id GROUP BY s.territory_id),
tc AS (SELECT *, 100.0 * covered / n_doc AS coverage_pct FROM t),
th AS (SELECT quantile_cont(panel, 0.5) AS pm, quantile_cont(coverage_pct, 0.25) AS cq FROM tc)
SELECT territory_id, panel, n_doc, calls, covered, coverage_pct,
       COALESCE(panel > th.pm, FALSE) AS is_high_potential, COALESCE(coverage_pct < th.cq, FALSE) AS is_low_coverage,
       COALESCE(panel > th.pm AND coverage_pct < th.cq, FALSE) AS underserved
FROM tc, th""")

CHANNEL_ECONOMICS_SQL = view_sql("""
SELECT channel, CAST(spend AS DECIMAL(24,2)) AS spend, CAST(conversions AS BIGINT) AS conversions,
       conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) AS roi,
       100.0 * spend::DOUBLE / SUM(spend::DOUBLE) OVER () AS budget_share_pct,
       CASE WHEN conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) < 1 THEN 'below 1'
            WHEN conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) > 2 THEN 'above 2'
            WHEN spend <> 0 THEN 'between' END AS band,
       (SELECT SUM(conversions) * 5000.0 / NULLIF(SUM(spend)::DOUBLE, 0) FROM c_spend) AS blended_roi
FROM channel_all""")

SHARE_TREND_SQL = view_sql("""
, ours AS (
  SELECT x.month_id, g.zone_name IN ('Northern Plains') AND ta.ta_name IN ('Cardiometabolic', 'Respiratory') AS pressured,
         SUM(x.units_prescribed) AS our
  FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id
  JOIN dim_therapeutic_area ta ON ta.ta_id = p.ta_id JOIN doctor_geo g ON g.doctor_id = x.doctor_id GROUP BY 1, 2),
comp AS (
  SELECT c.month_id, g.zone_name IN ('Northern Plains') AND ta.ta_name IN ('Cardiometabolic', 'Respiratory') AS pressured,
         SUM(c.competitor_units) AS comp
  FROM c_comp c JOIN dim_therapeutic_area ta ON ta.ta_id = c.ta_id JOIN doctor_geo g ON g.doctor_id = c.doctor_id
  GROUP BY 1, 2),
grid AS (SELECT month_id, pr AS pressured FROM cal, (VALUES (TRUE), (FALSE)) v(pr)),
s AS (
  SELECT grid.month_id, grid.pressured,
         CASE WHEN ours.our IS NOT NULL AND comp.comp IS NOT NULL
              THEN 100.0 * ours.our / NULLIF(ours.our + comp.comp, 0) END AS share_pct
  FROM grid LEFT JOIN ours ON ours.month_id = grid.month_id AND ours.pressured = grid.pressured
  LEFT JOIN comp ON comp.month_id = grid.month_id AND comp.pressured = grid.pressured)
SELECT month_id, pressured, share_pct,
       AVG(share_pct) FILTER (WHERE month_id BETWEEN 202201 AND 202206) OVER (PARTITION BY pressured) AS first6_mean,
       AVG(share_pct) FILTER (WHERE month_id BETWEEN 202407 AND 202412) OVER (PARTITION BY pressured) AS last6_mean
FROM s""")
