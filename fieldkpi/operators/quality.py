"""Data-quality checks: structural integrity, plausibility, and the six planted
commercial patterns the study expects to find.

Every check is a small DataFrame whose first column is ``check_name`` and
which has a boolean ``passed``; the measured values sit beside it. A check
reads whatever star it is given, so the same code audits raw extracts and
cleaned tables. Facts are always reduced to distinct keys or per-entity sums
before they meet a dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import in_period
from fieldkpi.functions import ranking
from fieldkpi.functions.stats import pct, ratio, safe_corr
from fieldkpi.operators import analysis, diagnostics, views
from fieldkpi.operators.views import view_sql
from fieldkpi.settings import (
    CRORE,
    DIGITAL,
    EXPECTED_DOCTORS,
    EXPECTED_HOSPITALS,
    EXPECTED_REPS,
    MARGIN_PER_CONVERSION,
    PRESSURED_TAS,
    PRESSURED_ZONES,
    PRINT,
    REVENUE_TARGET_CR,
)
from fieldkpi.sources.schemas import FACT_GRAINS
from fieldkpi.sources.tables import Star, durable

# The star's foreign keys checked for orphans: (child, column, parent, parent key).
FOREIGN_KEYS = (
    ("fact_prescriptions", "doctor_id", "dim_doctor", "doctor_id"),
    ("fact_prescriptions", "product_id", "dim_product", "product_id"),
    ("fact_prescriptions", "month_id", "dim_month", "month_id"),
    ("fact_competitor_rx", "doctor_id", "dim_doctor", "doctor_id"),
    ("fact_competitor_rx", "ta_id", "dim_therapeutic_area", "ta_id"),
    ("fact_sales_calls", "rep_id", "dim_sales_rep", "rep_id"),
    ("fact_sales_calls", "doctor_id", "dim_doctor", "doctor_id"),
    ("fact_marketing_spend", "campaign_id", "dim_campaign", "campaign_id"),
    ("fact_marketing_spend", "region_id", "dim_region", "region_id"),
    ("dim_doctor", "territory_id", "dim_territory", "territory_id"),
    ("dim_sales_rep", "territory_id", "dim_territory", "territory_id"),
)


def _table(star: Star, name: str) -> DataFrame:
    return views.calendar(star) if name == "dim_month" else getattr(star, name)


def _one_row(df: DataFrame, name: str, *cols: Column) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), *cols)


def fk_orphan_check(star: Star) -> DataFrame:
    """Orphan child rows per foreign key (NULL keys pass), plus an overall row."""
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        keys = _table(star, child).filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        parents = _table(star, parent).select(F.col(key).alias(col))
        orphans = keys.join(parents, col, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphans"))
        parts.append(orphans.select(F.lit(f"FK {child}.{col} -> {parent}.{key}").alias("check_name"),
                                    F.col("orphans").cast("long")))
    each = durable(reduce(DataFrame.unionByName, parts))
    failing = each.filter(F.col("orphans") > 0).withColumn("passed", F.lit(False))
    total = each.agg(F.sum("orphans").cast("long").alias("orphans")).select(
        F.lit("Referential integrity (all FKs)").alias("check_name"), "orphans",
        (F.col("orphans") == 0).alias("passed"))
    return failing.unionByName(total)


def grain_surplus_check(star: Star) -> DataFrame:
    """Rows beyond one per grain in each fact: repeats and restatements both count."""
    parts = []
    for table, grain in FACT_GRAINS.items():
        per = getattr(star, table).groupBy(*grain).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per.agg((F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("surplus"))
                     .select(F.lit(f"Grain uniqueness {table}").alias("check_name"), "surplus"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("surplus") == 0)


def _violations(df: DataFrame, rule: Column, name: str) -> DataFrame:
    return df.agg(F.count_if(~F.coalesce(rule, F.lit(False))).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")


def business_rule_check(star: Star) -> DataFrame:
    """Funnel, call-adherence and non-negativity rule breaks; a NULL operand is a break."""
    out = reduce(DataFrame.unionByName, [
        _violations(star.fact_marketing_spend, F.col("conversions") <= F.col("leads"), "conversions <= leads"),
        _violations(star.fact_sales_calls, F.col("calls_made") <= F.col("calls_planned") + 2,
                    "calls_made <= calls_planned + 2"),
        _violations(star.fact_prescriptions, (F.col("units_prescribed") >= 0) & (F.col("revenue") >= 0),
                    "No negative units/revenue"),
    ])
    return out.withColumn("passed", F.col("violations") == 0)


def entity_count_check(star: Star, expected_doctors: int = EXPECTED_DOCTORS,
                       expected_hospitals: int = EXPECTED_HOSPITALS, expected_reps: int = EXPECTED_REPS) -> DataFrame:
    """Doctor, hospital and rep counts against the counts the brief expects."""
    doctors = star.dim_doctor.select(F.count(F.lit(1))).scalar()
    hospitals = star.dim_hospital.select(F.count(F.lit(1))).scalar()
    reps = star.dim_sales_rep.agg(F.count(F.lit(1)).alias("reps"))
    return reps.select(
        F.lit("Entity counts match brief").alias("check_name"), doctors.alias("doctors"),
        hospitals.alias("hospitals"), F.col("reps"),
        ((doctors == expected_doctors) & (hospitals == expected_hospitals) & (F.col("reps") == expected_reps))
        .alias("passed"))


def rx_not_null_check(star: Star) -> DataFrame:
    """NULL cells among the Rx keys and units, summed over rows."""
    cols = ("doctor_id", "product_id", "month_id", "units_prescribed")
    nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in cols])
    return star.fact_prescriptions.agg(nulls.cast("long").alias("null_cells")).select(
        F.lit("No nulls in fact keys/measures").alias("check_name"), "null_cells",
        (F.col("null_cells") == 0).alias("passed"))


def revenue_target_check(star: Star, target_cr: float = REVENUE_TARGET_CR, history_months: int = 36,
                         tolerance_pct: float = 5) -> DataFrame:
    """Annualised Rx revenue in crore within ``tolerance_pct`` of the planning target."""
    annual = (F.col("rev").cast("double") / F.lit(CRORE) / F.lit(history_months / 12))
    out = star.fact_prescriptions.agg(F.sum("revenue").alias("rev")).select(
        F.lit("Revenue reconciliation").alias("check_name"), annual.alias("annual_cr"),
        F.lit(float(target_cr)).alias("target_cr"))
    ok = F.abs(F.col("annual_cr") - F.col("target_cr")) / F.col("target_cr") * 100 <= tolerance_pct
    return out.withColumn("passed", F.coalesce(ok, F.lit(False)))


def spend_ratio_check(star: Star, lo: float = 6, hi: float = 12) -> DataFrame:
    """Total marketing spend as % of total Rx revenue inside [lo, hi]."""
    spend = star.fact_marketing_spend.select(F.sum("spend")).scalar()
    out = star.fact_prescriptions.agg(F.sum("revenue").alias("rev")).select(
        F.lit("Marketing spend as % of revenue").alias("check_name"), pct(spend, F.col("rev")).alias("spend_pct"))
    return out.withColumn("passed", F.coalesce(F.col("spend_pct").between(lo, hi), F.lit(False)))


def effort_bias_check(star: Star, min_corr: float = 0.55, margin: float = 0.15) -> DataFrame:
    """P1: calls follow current volume (corr > min_corr) more than potential (by > margin)."""
    eff = analysis.effort_by_doctor(star)
    out = eff.agg(safe_corr("calls", "units").alias("corr_rx"), safe_corr("calls", "panel").alias("corr_panel"))
    ok = (F.col("corr_rx") > min_corr) & (F.col("corr_rx") > F.col("corr_panel") + margin)
    return out.select(F.lit("P1 Effort chases volume, not potential").alias("check_name"), "corr_rx",
                      "corr_panel", F.coalesce(ok, F.lit(False)).alias("passed"))


def diminishing_returns_check(star: Star) -> DataFrame:
    """P2: units per call in call deciles 1-3 exceed those in deciles 8-10 (all history)."""
    per = diagnostics.spread_deciles(analysis.effort_by_doctor(star), "calls", "units")
    out = per.agg(F.avg(F.when(F.col("decile") <= 3, F.col("rx_per_call"))).alias("low_mean"),
                  F.avg(F.when(F.col("decile") >= 8, F.col("rx_per_call"))).alias("high_mean"))
    return out.select(F.lit("P2 Diminishing returns on calls").alias("check_name"), "low_mean", "high_mean",
                      F.coalesce(F.col("low_mean") > F.col("high_mean"), F.lit(False)).alias("passed"))


def underserved_check(star: Star, min_count: int = 3) -> DataFrame:
    """P3: territories with panel above the median and calls per doctor below the first quartile."""
    geo = views.doctor_geo(star).select("doctor_id", "territory_id")
    d = star.dim_doctor.select("doctor_id", "patient_panel_size").join(geo, "doctor_id")
    calls = star.fact_sales_calls.groupBy("doctor_id").agg(F.sum("calls_made").alias("calls"))
    terr = d.join(calls, "doctor_id", "left").groupBy("territory_id").agg(
        F.sum("patient_panel_size").alias("panel"), F.count(F.lit(1)).alias("doctors"),
        F.sum("calls").alias("calls"))
    terr = terr.withColumn("cpd", ratio(F.col("calls"), F.col("doctors")))
    th = ranking.percentiles_of(terr, {"med": ("panel", 0.5), "q1": ("cpd", 0.25)})
    med, q1 = th.select("med").scalar(), th.select("q1").scalar()
    n = terr.agg(F.count_if((F.col("panel") > med) & (F.col("cpd") < q1)).cast("long").alias("underserved"))
    return n.select(F.lit("P3 Under-served high-potential territories").alias("check_name"), "underserved",
                    (F.col("underserved") >= min_count).alias("passed"))


def default_hero_brand(star: Star) -> Column:
    """The Decline-stage brand with the most all-history revenue (ties to the lower product_id)."""
    per = star.fact_prescriptions.groupBy("product_id").agg(F.sum("revenue").alias("rev"))
    p = star.dim_product.filter(F.col("lifecycle_stage") == "Decline").select("product_id", "brand_name")
    best = per.join(p, "product_id").agg(
        F.max(F.struct(F.col("rev"), (-F.col("product_id")).alias("neg"), F.col("brand_name"))).alias("b"))
    return best.select("b.brand_name").scalar()


def brand_divergence_check(star: Star, brand: str | None = None) -> DataFrame:
    """P4: a flat portfolio (first vs last 12 months) hides a falling hero brand and rising Growth brands."""
    cal = star.calendar
    first, last = cal.oldest(12), cal.newest(12)
    p = star.dim_product.select("product_id", "brand_name", "lifecycle_stage")
    hero = F.lit(brand) if brand is not None else default_hero_brand(star)
    rx = star.fact_prescriptions.filter(in_period(first + last)).join(p, "product_id")
    m = F.col("month_id")

    def change(sel: Column) -> tuple[Column, Column]:
        return (F.sum(F.when(sel & m.isin(first), F.col("revenue"))),
                F.sum(F.when(sel & m.isin(last), F.col("revenue"))))

    cols = []
    for name, sel in (("portfolio", F.lit(True)), ("brand", F.col("brand_name") == hero),
                      ("growth", F.col("lifecycle_stage") == "Growth")):
        a, b = change(sel)
        cols += [a.alias(f"{name}_a"), b.alias(f"{name}_b")]
    agg = rx.agg(*cols)
    chg = {k: F.when(F.col(f"{k}_a") != 0, pct(F.coalesce(F.col(f"{k}_b"), F.lit(0)) - F.col(f"{k}_a"), F.col(f"{k}_a")))
           for k in ("portfolio", "brand", "growth")}
    ok = ((chg["portfolio"] > -8) & (chg["portfolio"] < 4) & (chg["brand"] < -10) & (chg["growth"] > 15))
    return agg.select(F.lit("P4 Portfolio stagnation masks brand divergence").alias("check_name"),
                      chg["portfolio"].alias("portfolio_pct"), chg["brand"].alias("brand_pct"),
                      chg["growth"].alias("growth_pct"), F.coalesce(ok, F.lit(False)).alias("passed"))


def channel_skew_check(star: Star, low: str = PRINT, high: str = DIGITAL,
                       margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """P5: the low-return channel has ROI < 1 and > 25% of budget while the high one has ROI > 2."""
    ch = views.spend_by_channel(star)
    c = F.col("channel")
    agg = ch.agg(
        F.sum(F.when(c == low, F.col("conversions"))).alias("lc"), F.sum(F.when(c == low, F.col("spend"))).alias("ls"),
        F.sum(F.when(c == high, F.col("conversions"))).alias("hc"), F.sum(F.when(c == high, F.col("spend"))).alias("hs"),
        F.sum("spend").alias("all"))
    out = agg.select(
        F.lit("P5 Spend skewed to low-ROI channel").alias("check_name"),
        ratio(F.col("lc") * F.lit(margin), F.col("ls")).alias("print_roi"),
        ratio(F.col("hc") * F.lit(margin), F.col("hs")).alias("digital_roi"),
        F.coalesce(pct(F.col("ls"), F.col("all")), F.lit(0.0)).alias("print_share_pct"))
    ok = (F.col("print_roi") < 1) & (F.col("digital_roi") > 2) & (F.col("print_share_pct") > 25)
    return out.withColumn("passed", F.coalesce(ok, F.lit(False)))


def share_erosion_check(star: Star, zones=PRESSURED_ZONES, tas=PRESSURED_TAS) -> DataFrame:
    """P6: pooled share falls by > 5 points in pressured cells and moves < 3 points elsewhere.

    Our cells (doctor, TA, month) take the competitor units of the same cell,
    0 when absent; competitor-only cells are ignored.
    """
    cal = star.calendar
    first, last = cal.oldest(6), cal.newest(6)
    months = first + last
    p = star.dim_product.select("product_id", "ta_id")
    ours = (star.fact_prescriptions.filter(in_period(months)).join(p, "product_id")
            .groupBy("doctor_id", "ta_id", "month_id").agg(F.sum("units_prescribed").alias("our")))
    comp = (star.fact_competitor_rx.filter(in_period(months))
            .groupBy("doctor_id", "ta_id", "month_id").agg(F.sum("competitor_units").alias("comp")))
    geo = views.doctor_geo(star).select("doctor_id", "zone_name")
    ta = star.dim_therapeutic_area.select("ta_id", "ta_name")
    cells = (ours.join(comp, ["doctor_id", "ta_id", "month_id"], "left").join(geo, "doctor_id")
             .join(ta, "ta_id"))
    pr = F.col("zone_name").isin(list(zones)) & F.col("ta_name").isin(list(tas))
    m = F.col("month_id")
    comp0 = F.coalesce(F.col("comp"), F.lit(0))

    def share(sel: Column) -> Column:
        o = F.sum(F.when(sel, F.col("our")))
        return pct(o, o + F.sum(F.when(sel, comp0)))

    out = cells.agg(share(pr & m.isin(first)).alias("pressured_first"), share(pr & m.isin(last)).alias("pressured_last"),
                    share(~pr & m.isin(first)).alias("rest_first"), share(~pr & m.isin(last)).alias("rest_last"))
    ok = ((F.col("pressured_last") < F.col("pressured_first") - 5)
          & (F.abs(F.col("rest_last") - F.col("rest_first")) < 3))
    return out.select(F.lit("P6 Localized competitive erosion").alias("check_name"), "pressured_first",
                      "pressured_last", "rest_first", "rest_last", F.coalesce(ok, F.lit(False)).alias("passed"))


STRUCTURAL = (fk_orphan_check, grain_surplus_check, business_rule_check, entity_count_check, rx_not_null_check)
PLAUSIBILITY = (revenue_target_check, spend_ratio_check)
PLANTED = (effort_bias_check, diminishing_returns_check, underserved_check, brand_divergence_check,
           channel_skew_check, share_erosion_check)


def run_checks(star: Star) -> DataFrame:
    """Every check on ``star`` as (check_name, category, passed), materialised once."""
    parts = []
    for category, checks in (("structural", STRUCTURAL), ("plausibility", PLAUSIBILITY), ("planted", PLANTED)):
        for check in checks:
            parts.append(check(star).select("check_name", F.lit(category).alias("category"), "passed"))
    return durable(reduce(DataFrame.unionByName, parts))


def summarize_checks(checks: DataFrame) -> DataFrame:
    """The checks plus one summary row per category, the publish 'gate' (structural) and 'all'."""
    per_cat = checks.groupBy("category").agg(F.bool_and("passed").alias("passed")).select(
        F.concat(F.lit("summary:"), F.col("category")).alias("check_name"), F.lit("summary").alias("category"),
        "passed")
    overall = checks.agg(
        F.coalesce(F.bool_and(F.when(F.col("category") == "structural", F.col("passed"))), F.lit(True)).alias("gate"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("all"))
    gates = overall.select(F.explode(F.array(
        F.struct(F.lit("gate").alias("check_name"), F.lit("summary").alias("category"), F.col("gate").alias("passed")),
        F.struct(F.lit("all").alias("check_name"), F.lit("summary").alias("category"), F.col("all").alias("passed")),
    )).alias("r")).select("r.*")
    return checks.unionByName(per_cat).unionByName(gates)


FK_ORPHAN_CHECK_SQL = """
WITH cal AS (SELECT CAST((i // 12) * 100 + i % 12 + 1 AS INTEGER) AS month_id FROM range(24264, 24300) t(i)),
o AS (
  SELECT 'FK fact_prescriptions.doctor_id -> dim_doctor.doctor_id' AS check_name,
         COUNT(*) FILTER (WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM dim_doctor)) AS orphans
  FROM fact_prescriptions
  UNION ALL SELECT 'FK fact_prescriptions.product_id -> dim_product.product_id',
         COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product))
  FROM fact_prescriptions
  UNION ALL SELECT 'FK fact_prescriptions.month_id -> dim_month.month_id',
         COUNT(*) FILTER (WHERE month_id IS NOT NULL AND month_id NOT IN (SELECT month_id FROM cal)) FROM fact_prescriptions
  UNION ALL SELECT 'FK fact_competitor_rx.doctor_id -> dim_doctor.doctor_id',
         COUNT(*) FILTER (WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM dim_doctor))
  FROM fact_competitor_rx
  UNION ALL SELECT 'FK fact_competitor_rx.ta_id -> dim_therapeutic_area.ta_id',
         COUNT(*) FILTER (WHERE ta_id IS NOT NULL AND ta_id NOT IN (SELECT ta_id FROM dim_therapeutic_area))
  FROM fact_competitor_rx
  UNION ALL SELECT 'FK fact_sales_calls.rep_id -> dim_sales_rep.rep_id',
         COUNT(*) FILTER (WHERE rep_id IS NOT NULL AND rep_id NOT IN (SELECT rep_id FROM dim_sales_rep))
  FROM fact_sales_calls
  UNION ALL SELECT 'FK fact_sales_calls.doctor_id -> dim_doctor.doctor_id',
         COUNT(*) FILTER (WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM dim_doctor))
  FROM fact_sales_calls
  UNION ALL SELECT 'FK fact_marketing_spend.campaign_id -> dim_campaign.campaign_id',
         COUNT(*) FILTER (WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM dim_campaign))
  FROM fact_marketing_spend
  UNION ALL SELECT 'FK fact_marketing_spend.region_id -> dim_region.region_id',
         COUNT(*) FILTER (WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region))
  FROM fact_marketing_spend
  UNION ALL SELECT 'FK dim_doctor.territory_id -> dim_territory.territory_id',
         COUNT(*) FILTER (WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM dim_territory))
  FROM dim_doctor
  UNION ALL SELECT 'FK dim_sales_rep.territory_id -> dim_territory.territory_id',
         COUNT(*) FILTER (WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM dim_territory))
  FROM dim_sales_rep)
SELECT check_name, CAST(orphans AS BIGINT) AS orphans, FALSE AS passed FROM o WHERE orphans > 0
UNION ALL
SELECT 'Referential integrity (all FKs)', CAST(SUM(orphans) AS BIGINT), SUM(orphans) = 0 FROM o"""

GRAIN_SURPLUS_CHECK_SQL = """
WITH g AS (
SELECT 'Grain uniqueness fact_prescriptions' AS check_name,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT doctor_id, product_id, month_id FROM fact_prescriptions))
            AS BIGINT) AS surplus
FROM fact_prescriptions
UNION ALL SELECT 'Grain uniqueness fact_competitor_rx',
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT doctor_id, ta_id, month_id FROM fact_competitor_rx))
FROM fact_competitor_rx
UNION ALL SELECT 'Grain uniqueness fact_sales_calls',
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT rep_id, doctor_id, month_id FROM fact_sales_calls))
FROM fact_sales_calls
UNION ALL SELECT 'Grain uniqueness fact_marketing_spend',
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT campaign_id, region_id, month_id FROM fact_marketing_spend))
FROM fact_marketing_spend)
SELECT check_name, CAST(surplus AS BIGINT) AS surplus, surplus = 0 AS passed FROM g"""

BUSINESS_RULE_CHECK_SQL = """
WITH v AS (
  SELECT 'conversions <= leads' AS check_name,
         COUNT(*) FILTER (WHERE NOT COALESCE(conversions <= leads, FALSE)) AS violations FROM fact_marketing_spend
  UNION ALL SELECT 'calls_made <= calls_planned + 2',
         COUNT(*) FILTER (WHERE NOT COALESCE(calls_made <= calls_planned + 2, FALSE)) FROM fact_sales_calls
  UNION ALL SELECT 'No negative units/revenue',
         COUNT(*) FILTER (WHERE NOT COALESCE(units_prescribed >= 0 AND revenue >= 0, FALSE)) FROM fact_prescriptions)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v"""

ENTITY_COUNT_CHECK_SQL = """
SELECT 'Entity counts match brief' AS check_name, (SELECT COUNT(*) FROM dim_doctor) AS doctors,
       (SELECT COUNT(*) FROM dim_hospital) AS hospitals, (SELECT COUNT(*) FROM dim_sales_rep) AS reps,
       (SELECT COUNT(*) FROM dim_doctor) = 1500 AND (SELECT COUNT(*) FROM dim_hospital) = 150
         AND (SELECT COUNT(*) FROM dim_sales_rep) = 50 AS passed"""

RX_NOT_NULL_CHECK_SQL = """
SELECT 'No nulls in fact keys/measures' AS check_name,
       CAST(COUNT(*) FILTER (WHERE doctor_id IS NULL) + COUNT(*) FILTER (WHERE product_id IS NULL)
            + COUNT(*) FILTER (WHERE month_id IS NULL) + COUNT(*) FILTER (WHERE units_prescribed IS NULL) AS BIGINT)
         AS null_cells,
       COUNT(*) FILTER (WHERE doctor_id IS NULL OR product_id IS NULL OR month_id IS NULL
                        OR units_prescribed IS NULL) = 0 AS passed
FROM fact_prescriptions"""

REVENUE_TARGET_CHECK_SQL = view_sql("""
SELECT 'Revenue reconciliation' AS check_name, SUM(revenue)::DOUBLE / 1e7 / 3 AS annual_cr, 1450.0 AS target_cr,
       COALESCE(abs(SUM(revenue)::DOUBLE / 1e7 / 3 - 1450.0) / 1450.0 * 100 <= 5, FALSE) AS passed
FROM c_rx""")

SPEND_RATIO_CHECK_SQL = view_sql("""
, t AS (SELECT (SELECT SUM(spend)::DOUBLE FROM c_spend) AS s, (SELECT SUM(revenue)::DOUBLE FROM c_rx) AS r)
SELECT 'Marketing spend as % of revenue' AS check_name, 100 * s / NULLIF(r, 0) AS spend_pct,
       COALESCE(100 * s / NULLIF(r, 0) BETWEEN 6 AND 12, FALSE) AS passed FROM t""")

EFFORT_BIAS_CHECK_SQL = view_sql(analysis.EFFORT_BY_DOCTOR_SQL_CTE + """
, c AS (SELECT CASE WHEN stddev_samp(calls) > 0 AND stddev_samp(units) > 0 THEN corr(calls, units) END AS corr_rx,
               CASE WHEN stddev_samp(calls) > 0 AND stddev_samp(panel) > 0 THEN corr(calls, panel) END AS corr_panel
        FROM eff)
SELECT 'P1 Effort chases volume, not potential' AS check_name, corr_rx, corr_panel,
       COALESCE(corr_rx > 0.55 AND corr_rx > corr_panel + 0.15, FALSE) AS passed FROM c""")

DIMINISHING_RETURNS_CHECK_SQL = view_sql(analysis.EFFORT_BY_DOCTOR_SQL_CTE + """
, r AS (SELECT *, row_number() OVER (ORDER BY calls, doctor_id) AS rk, COUNT(*) OVER () AS n FROM eff),
d AS (SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(10.0 * (rk - 1) / (n - 1)) AS INTEGER)) END AS decile
      FROM r),
p AS (SELECT decile, SUM(units)::DOUBLE / greatest(SUM(calls), 1) AS rpc FROM d GROUP BY decile),
m AS (SELECT AVG(rpc) FILTER (WHERE decile <= 3) AS low_mean, AVG(rpc) FILTER (WHERE decile >= 8) AS high_mean FROM p)
SELECT 'P2 Diminishing returns on calls' AS check_name, low_mean, high_mean,
       COALESCE(low_mean > high_mean, FALSE) AS passed FROM m""")

UNDERSERVED_CHECK_SQL = view_sql("""
, t AS (
  SELECT g.territory_id, SUM(d.patient_panel_size) AS panel, COUNT(*) AS doctors, SUM(c.calls) AS calls
  FROM c_doctor d JOIN doctor_geo g ON g.doctor_id = d.doctor_id
  LEFT JOIN (SELECT doctor_id, SUM(calls_made) AS calls FROM c_calls GROUP BY 1) c ON c.doctor_id = d.doctor_id
  GROUP BY g.territory_id),
tc AS (SELECT *, calls::DOUBLE / doctors AS cpd FROM t),
th AS (SELECT quantile_cont(panel, 0.5) AS pm, quantile_cont(cpd, 0.25) AS q1 FROM tc)
SELECT 'P3 Under-served high-potential territories' AS check_name,
       CAST(COUNT(*) FILTER (WHERE panel > pm AND cpd < q1) AS BIGINT) AS underserved,
       COUNT(*) FILTER (WHERE panel > pm AND cpd < q1) >= 3 AS passed
FROM tc, th""")

BRAND_DIVERGENCE_CHECK_SQL = view_sql("""
, hero AS (
  SELECT p.brand_name FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id
  WHERE p.lifecycle_stage = 'Decline' GROUP BY p.product_id, p.brand_name
  ORDER BY SUM(x.revenue) DESC, p.product_id LIMIT 1),
a AS (
  SELECT SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202201 AND 202212)::DOUBLE AS pa,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202401 AND 202412)::DOUBLE AS pb,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202201 AND 202212 AND p.brand_name = (SELECT brand_name FROM hero))::DOUBLE AS ba,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202401 AND 202412 AND p.brand_name = (SELECT brand_name FROM hero))::DOUBLE AS bb,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202201 AND 202212 AND p.lifecycle_stage = 'Growth')::DOUBLE AS ga,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202401 AND 202412 AND p.lifecycle_stage = 'Growth')::DOUBLE AS gb
  FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id),
c AS (SELECT 100 * (COALESCE(pb, 0) - pa) / NULLIF(pa, 0) AS portfolio_pct, 100 * (COALESCE(bb, 0) - ba) / NULLIF(ba, 0) AS brand_pct,
             100 * (COALESCE(gb, 0) - ga) / NULLIF(ga, 0) AS growth_pct FROM a)
SELECT 'P4 Portfolio stagnation masks brand divergence' AS check_name, portfolio_pct, brand_pct, growth_pct,
       COALESCE(portfolio_pct > -8 AND portfolio_pct < 4 AND brand_pct < -10 AND growth_pct > 15, FALSE) AS passed
FROM c""")

CHANNEL_SKEW_CHECK_SQL = view_sql("""
, c AS (
  SELECT (SELECT conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) FROM channel_all WHERE channel = 'Print & Conferences')
           AS print_roi,
         (SELECT conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) FROM channel_all WHERE channel = 'Digital & CME')
           AS digital_roi,
         COALESCE(100 * (SELECT spend::DOUBLE FROM channel_all WHERE channel = 'Print & Conferences')
                  / NULLIF((SELECT SUM(spend)::DOUBLE FROM channel_all), 0), 0) AS print_share_pct)
SELECT 'P5 Spend skewed to low-ROI channel' AS check_name, print_roi, digital_roi, print_share_pct,
       COALESCE(print_roi < 1 AND digital_roi > 2 AND print_share_pct > 25, FALSE) AS passed FROM c""")

SHARE_EROSION_CHECK_SQL = view_sql("""
, ours AS (SELECT x.doctor_id, p.ta_id, x.month_id, SUM(x.units_prescribed) AS our
           FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id GROUP BY 1, 2, 3),
comp AS (SELECT doctor_id, ta_id, month_id, SUM(competitor_units) AS comp FROM c_comp GROUP BY 1, 2, 3),
cells AS (
  SELECT o.month_id, o.our, COALESCE(c.comp, 0) AS comp,
         g.zone_name IN ('Northern Plains') AND ta.ta_name IN ('Cardiometabolic', 'Respiratory') AS pr
  FROM ours o LEFT JOIN comp c ON c.doctor_id = o.doctor_id AND c.ta_id = o.ta_id AND c.month_id = o.month_id
  JOIN doctor_geo g ON g.doctor_id = o.doctor_id JOIN dim_therapeutic_area ta ON ta.ta_id = o.ta_id),
s AS (
  SELECT 100.0 * SUM(our) FILTER (WHERE pr AND month_id BETWEEN 202201 AND 202206)
           / NULLIF(SUM(our + comp) FILTER (WHERE pr AND month_id BETWEEN 202201 AND 202206), 0) AS pressured_first,
         100.0 * SUM(our) FILTER (WHERE pr AND month_id BETWEEN 202407 AND 202412)
           / NULLIF(SUM(our + comp) FILTER (WHERE pr AND month_id BETWEEN 202407 AND 202412), 0) AS pressured_last,
         100.0 * SUM(our) FILTER (WHERE NOT pr AND month_id BETWEEN 202201 AND 202206)
           / NULLIF(SUM(our + comp) FILTER (WHERE NOT pr AND month_id BETWEEN 202201 AND 202206), 0) AS rest_first,
         100.0 * SUM(our) FILTER (WHERE NOT pr AND month_id BETWEEN 202407 AND 202412)
           / NULLIF(SUM(our + comp) FILTER (WHERE NOT pr AND month_id BETWEEN 202407 AND 202412), 0) AS rest_last
  FROM cells)
SELECT 'P6 Localized competitive erosion' AS check_name, pressured_first, pressured_last, rest_first, rest_last,
       COALESCE(pressured_last < pressured_first - 5 AND abs(rest_last - rest_first) < 3, FALSE) AS passed FROM s""")


# Declared constraints of the star, checked by contract_check. Lengths are the
# declared VARCHAR sizes; enumerations the allowed texts.
VARCHAR_LENGTHS = {
    "dim_therapeutic_area": {"ta_name": 40, "seasonality_profile": 20},
    "dim_product": {"brand_name": 40, "molecule": 60, "dosage_form": 30, "lifecycle_stage": 12},
    "dim_campaign": {"campaign_name": 80, "channel": 30, "objective": 60},
    "dim_region": {"zone_name": 20, "region_name": 60, "state": 60},
    "dim_territory": {"territory_name": 60, "city": 60, "urbanicity_tier": 10},
    "dim_sales_rep": {"rep_name": 80, "employment_status": 12},
    "dim_hospital": {"hospital_name": 100, "hospital_type": 20},
    "dim_doctor": {"doctor_name": 80, "specialty": 40},
}
ENUMERATIONS = {
    ("dim_territory", "urbanicity_tier"): ("Metro", "Tier-1", "Tier-2", "Tier-3"),
    ("dim_sales_rep", "employment_status"): ("Active", "On-Leave", "Vacant"),
    ("dim_hospital", "hospital_type"): ("Corporate", "Private", "Government", "Nursing Home", "Clinic"),
    ("dim_product", "lifecycle_stage"): ("Launch", "Growth", "Mature", "Decline"),
    ("dim_campaign", "channel"): ("Print & Conferences", "Field Samples", "Patient Programs", "KOL Engagement",
                                  "Digital & CME"),
}
NULLABLE = {("dim_region", "rm_id"), ("dim_territory", "rep_id"), ("dim_doctor", "hospital_id")}
RANGE_RULES = {
    "dim_sales_rep": ("experience_years >= 0",
                      "monthly_call_target > 0"),
    "dim_hospital": ("bed_count >= 0",
                     "annual_patient_volume >= 0"),
    "dim_doctor": ("years_in_practice >= 0",
                   "patient_panel_size >= 0"),
    "dim_product": ("unit_price > 0", "unit_price > cost_per_unit",
                    "cost_per_unit >= 0"),
    "fact_prescriptions": ("units_prescribed >= 0", "revenue >= 0",
                           "new_patient_count >= 0"),
    "fact_competitor_rx": ("competitor_units >= 0",),
    "fact_sales_calls": ("calls_planned >= 0", "calls_made >= 0",
                         "samples_dropped >= 0",
                         "calls_made <= calls_planned + 2"),
    "fact_marketing_spend": ("spend >= 0", "leads >= 0",
                             "conversions >= 0",
                             "conversions <= leads"),
}
UNIQUE_KEYS = {
    "dim_therapeutic_area": (("ta_id",), ("ta_name",)), "dim_product": (("product_id",), ("brand_name",)),
    "dim_campaign": (("campaign_id",),), "dim_region": (("region_id",),), "dim_territory": (("territory_id",),),
    "dim_sales_rep": (("rep_id",), ("territory_id",)), "dim_hospital": (("hospital_id",),),
    "dim_doctor": (("doctor_id",),),
    **{t: (g,) for t, g in FACT_GRAINS.items()},
}
DECLARED_FOREIGN_KEYS = FOREIGN_KEYS + (
    ("dim_territory", "region_id", "dim_region", "region_id"),
    ("dim_territory", "rep_id", "dim_sales_rep", "rep_id"),
    ("dim_sales_rep", "region_id", "dim_region", "region_id"),
    ("dim_hospital", "territory_id", "dim_territory", "territory_id"),
    ("dim_doctor", "hospital_id", "dim_hospital", "hospital_id"),
    ("dim_product", "ta_id", "dim_therapeutic_area", "ta_id"),
    ("dim_campaign", "product_id", "dim_product", "product_id"),
    ("dim_campaign", "start_month_id", "dim_month", "month_id"),
    ("dim_campaign", "end_month_id", "dim_month", "month_id"),
    ("fact_competitor_rx", "month_id", "dim_month", "month_id"),
    ("fact_sales_calls", "month_id", "dim_month", "month_id"),
    ("fact_marketing_spend", "product_id", "dim_product", "product_id"),
    ("fact_marketing_spend", "month_id", "dim_month", "month_id"),
)


def contract_check(star: Star) -> DataFrame:
    """Every declared constraint as a row: (check_name, table_name, constraint_type, violations, passed).

    NOT NULL counts NULL cells; CHECK-style rules (length, range, enumeration,
    price above cost) let a NULL pass as SQL does; primary and unique keys count
    surplus rows per key; foreign keys count orphan rows with a non-NULL key.
    Row rules of one table are evaluated in a single pass over it.
    """
    from fieldkpi.sources.schemas import RAW_SCHEMAS
    parts = []
    for table in RAW_SCHEMAS:
        df = getattr(star, table)
        rules: list[tuple[str, str, Column]] = []
        for f in RAW_SCHEMAS[table].fields:
            if f.name != "extracted_at" and (table, f.name) not in NULLABLE:
                rules.append((f"{table}.{f.name} NOT NULL", "not_null", F.col(f.name).isNotNull()))
        for col, n in VARCHAR_LENGTHS.get(table, {}).items():
            rules.append((f"{table}.{col} length <= {n}", "length", F.length(col) <= n))
        for (t, col), allowed in ENUMERATIONS.items():
            if t == table:
                rules.append((f"{table}.{col} in enumeration", "enumeration", F.col(col).isin(list(allowed))))
        for rule in RANGE_RULES.get(table, ()):
            rules.append((f"{table} {rule}", "range", F.expr(rule)))
        agg = df.agg(*[F.count_if(~rule if kind == "not_null" else ~F.coalesce(rule, F.lit(True)))
                       .alias(f"r{i}") for i, (_, kind, rule) in enumerate(rules)])
        rows = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.lit(kind).alias("constraint_type"),
                                            F.col(f"r{i}").cast("long").alias("violations"))
                                   for i, (name, kind, _) in enumerate(rules)]))
        parts.append(agg.select(rows.alias("r")).select(F.col("r.check_name"), F.lit(table).alias("table_name"),
                                                         "r.constraint_type", "r.violations"))
        for key in UNIQUE_KEYS.get(table, ()):
            per = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            kind = "primary_key" if key[0] == RAW_SCHEMAS[table].fields[0].name and len(key) == 1 else "unique"
            parts.append(per.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations"))
                         .select(F.lit(f"{table} unique ({', '.join(key)})").alias("check_name"),
                                 F.lit(table).alias("table_name"), F.lit(kind).alias("constraint_type"),
                                 "violations"))
    for child, col, parent, key in DECLARED_FOREIGN_KEYS:
        keys = _table(star, child).filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        parents = _table(star, parent).select(F.col(key).alias(col))
        parts.append(keys.join(parents, col, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long")
                                                              .alias("violations"))
                     .select(F.lit(f"FK {child}.{col} -> {parent}.{key}").alias("check_name"),
                             F.lit(child).alias("table_name"), F.lit("foreign_key").alias("constraint_type"),
                             "violations"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("violations") == 0)


def _contract_check_sql() -> str:
    """The constraint audit in DuckDB, generated from the same declared constraints."""
    from fieldkpi.sources.schemas import RAW_SCHEMAS
    source = {"dim_doctor": "c_doctor", "dim_month": "cal"}
    parts = []
    for table in RAW_SCHEMAS:
        src = source.get(table, table)
        for f in RAW_SCHEMAS[table].fields:
            if f.name != "extracted_at" and (table, f.name) not in NULLABLE:
                parts.append(f"SELECT '{table}.{f.name} NOT NULL', '{table}', 'not_null', "
                             f"COUNT(*) FILTER (WHERE {f.name} IS NULL) FROM {src}")
        for col, n in VARCHAR_LENGTHS.get(table, {}).items():
            parts.append(f"SELECT '{table}.{col} length <= {n}', '{table}', 'length', "
                         f"COUNT(*) FILTER (WHERE NOT COALESCE(length({col}) <= {n}, TRUE)) FROM {src}")
        for (t, col), allowed in ENUMERATIONS.items():
            if t == table:
                values = ", ".join("'" + v + "'" for v in allowed)
                parts.append(f"SELECT '{table}.{col} in enumeration', '{table}', 'enumeration', "
                             f"COUNT(*) FILTER (WHERE NOT COALESCE({col} IN ({values}), TRUE)) FROM {src}")
        for rule in RANGE_RULES.get(table, ()):
            parts.append(f"SELECT '{table} {rule}', '{table}', 'range', "
                         f"COUNT(*) FILTER (WHERE NOT COALESCE({rule}, TRUE)) FROM {src}")
        for key in UNIQUE_KEYS.get(table, ()):
            kind = "primary_key" if key[0] == RAW_SCHEMAS[table].fields[0].name and len(key) == 1 else "unique"
            cols = ", ".join(key)
            parts.append(f"SELECT '{table} unique ({cols})', '{table}', '{kind}', "
                         f"(SELECT COUNT(*) - COUNT(DISTINCT ({cols})) FROM {src})")
    for child, col, parent, key in DECLARED_FOREIGN_KEYS:
        parts.append(f"SELECT 'FK {child}.{col} -> {parent}.{key}', '{child}', 'foreign_key', "
                     f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN "
                     f"(SELECT {key} FROM {source.get(parent, parent)} WHERE {key} IS NOT NULL)) "
                     f"FROM {source.get(child, child)}")
    body = " UNION ALL ".join(parts)
    return view_sql(f", k(check_name, table_name, constraint_type, violations) AS ({body}) "
                    "SELECT check_name, table_name, constraint_type, CAST(violations AS BIGINT) AS violations, "
                    "violations = 0 AS passed FROM k")


CONTRACT_CHECK_SQL = _contract_check_sql()
