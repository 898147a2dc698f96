"""Business query library: ranking and targeting, regional growth, product and
marketing mix, and sales-force effectiveness.

Top-k reports never sort all doctors in one task. They take the k best rows
with a distributed top-k (``orderBy().limit()``), which is a prefix of the
total order, so positions, RANK and DENSE_RANK inside that prefix equal the
global ones. Whatever the prefix cannot see (the total row count, rows tied
with the last kept row) comes from aggregates over the whole set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import in_period
from fieldkpi.functions import ranking
from fieldkpi.functions.stats import safe_corr
from fieldkpi.operators import views
from fieldkpi.operators.views import MONEY, exact_round, exact_share_change, money_round
from fieldkpi.settings import CRORE, LAKH
from fieldkpi.sources.tables import Star, durable


def top_prefix(df: DataFrame, value: str, key: str, n: int, *, materialized: bool = False) -> DataFrame:
    """The first ``n`` rows by ``value`` descending, ``key`` ascending, with global tie facts.

    Adds: ``position`` (1..n), ``rows_all`` (rows in ``df``), ``rnk`` (RANK),
    ``dense_rnk`` (DENSE_RANK), ``at_least`` (rows of ``df`` whose value is >= this one),
    ``sum_at_least`` (their summed value) and ``ties`` (rows of ``df`` sharing the value).
    ``df`` is materialised once (unless the caller already did), so the prefix and
    the global facts read it instead of re-aggregating the facts behind it.
    """
    if not materialized:
        df = durable(df)
    top = df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc()).limit(n)
    rows_all = df.select(F.count(F.lit(1))).scalar()
    cut = top.select(F.min(value)).scalar()
    # Every value at or above the cut appears in the prefix, so this table has at most n rows.
    tie = (df.filter(F.col(value) >= cut).groupBy(value)
           .agg(F.count(F.lit(1)).alias("ties"), F.sum(value).alias("_sum")))
    w_desc = Window.orderBy(F.col(value).desc())
    tie = tie.select(
        value, "ties",
        F.sum("ties").over(w_desc.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("at_least"),
        F.sum("_sum").over(w_desc.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("sum_at_least"),
        F.dense_rank().over(w_desc).alias("dense_rnk"))
    pos_w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc())
    out = top.join(F.broadcast(tie), value, "left")
    return out.withColumns({
        "position": F.row_number().over(pos_w).cast("long"),
        "rows_all": rows_all,
        "rnk": (F.col("at_least") - F.col("ties") + 1).cast("int"),
    })


# ---------------------------------------------------------------- ranking and targeting

def top_prescribers(star: Star, n: int = 25) -> DataFrame:
    """Top doctors by TTM revenue: rank, decile over all doctors, lakh, share and cumulative share."""
    dk = durable(views.doctor_kpi(star))
    total = dk.select(F.sum("ttm_revenue")).scalar()
    top = top_prefix(dk, "ttm_revenue", "doctor_id", n, materialized=True)
    tiles = top.withColumn("group_rows", F.col("rows_all")).orderBy("position")
    return tiles.select(
        F.col("rnk"),
        ranking.ntile(10).alias("decile"),
        "doctor_id", "specialty", "region_name",
        money_round(F.col("ttm_revenue"), LAKH, 1).alias("ttm_rev_lakh"),
        exact_round(F.col("ttm_revenue"), total, 3, 100).alias("pct_of_total"),
        exact_round(F.col("sum_at_least"), total, 1, 100).alias("cumulative_pct"),
    )


def region_leaders(star: Star) -> DataFrame:
    """The highest-TTM-revenue doctor of each region, ties to the lowest doctor_id.

    A grouped max of (revenue, -doctor_id) is a partial aggregate, so a region
    holding a third of all doctors is reduced map-side like any other.
    """
    dk = views.doctor_kpi(star)
    best = F.max(F.struct(F.col("ttm_revenue"), (-F.col("doctor_id")).alias("neg_id"),
                          F.col("doctor_id"), F.col("specialty"), F.col("region_name")))
    lead = dk.groupBy("region_id").agg(best.alias("b"))
    return lead.select(
        "region_id", F.col("b.region_name").alias("region_name"), F.col("b.doctor_id").alias("doctor_id"),
        F.col("b.specialty").alias("specialty"),
        money_round(F.col("b.ttm_revenue"), LAKH, 1).alias("ttm_rev_lakh"))


def decile_migration(star: Star) -> DataFrame:
    """Histogram of PY decile minus TTM decile over doctors with Rx in any calendar month."""
    cal = star.calendar
    m = F.col("month_id")
    docs = (star.fact_prescriptions.filter(in_period(cal.months())).groupBy("doctor_id").agg(
        F.coalesce(F.sum(F.when(m.isin(cal.ttm), F.col("revenue"))), F.lit(0)).alias("ttm"),
        F.coalesce(F.sum(F.when(m.isin(cal.py), F.col("revenue"))), F.lit(0)).alias("py")))
    deciles = ranking.tiles(docs, "doctor_id", {"ttm_decile": "ttm", "py_decile": "py"}, 10)
    moved = deciles.select((F.col("py_decile") - F.col("ttm_decile")).cast("int").alias("deciles_improved"))
    return moved.groupBy("deciles_improved").agg(F.count(F.lit(1)).alias("doctors"))


def hospital_revenue(star: Star, keep_empty: bool) -> DataFrame:
    """Hospitals whose territory and region exist, with affiliated doctors and their TTM revenue.

    Doctors reach a hospital through their parsed ``hospital_id``. With
    ``keep_empty`` hospitals without doctors stay, at 0 doctors and 0 revenue.
    """
    dk = views.doctor_kpi(star).select("doctor_id", "ttm_revenue")
    d = star.dim_doctor.select("doctor_id", "hospital_id").filter(F.col("hospital_id").isNotNull())
    per_hosp = d.join(dk, "doctor_id").groupBy("hospital_id").agg(
        F.count_distinct("doctor_id").alias("affiliated_doctors"), F.sum("ttm_revenue").alias("revenue"))
    h = star.dim_hospital.select("hospital_id", "territory_id", "hospital_name", "hospital_type", "bed_count")
    geo = star.dim_territory.select("territory_id", "region_id").join(
        star.dim_region.select("region_id", "region_name"), "region_id")
    out = h.join(geo, "territory_id").join(per_hosp, "hospital_id", "left" if keep_empty else "inner")
    return out.select(
        "hospital_id", "hospital_name", "hospital_type", "region_name", "bed_count",
        F.coalesce(F.col("affiliated_doctors"), F.lit(0)).cast("long").alias("affiliated_doctors"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


def hospital_ranking(star: Star, n: int = 15) -> DataFrame:
    """Top hospitals by affiliated doctors' TTM revenue, densely ranked; doctor-less ones excluded."""
    top = top_prefix(hospital_revenue(star, keep_empty=False), "revenue", "hospital_id", n)
    return top.orderBy("position").select(
        "hospital_id", "hospital_name", "hospital_type", "region_name", "bed_count", "affiliated_doctors",
        money_round(F.col("revenue"), LAKH, 1).alias("ttm_rev_lakh"),
        F.col("dense_rnk").cast("int").alias("value_rank"),
    )


# ---------------------------------------------------------------- regional and growth

def rx_bands_by_region(star: Star) -> DataFrame:
    """TTM and PY revenue per region of the doctor's territory (NULL for an empty band)."""
    cal = star.calendar
    m = F.col("month_id")
    per_doc = star.fact_prescriptions.filter(in_period(cal.months())).groupBy("doctor_id").agg(
        F.sum(F.when(m.isin(cal.ttm), F.col("revenue"))).alias("ttm"),
        F.sum(F.when(m.isin(cal.py), F.col("revenue"))).alias("py"),
        F.count(F.lit(1)).alias("rows"))
    geo = views.doctor_geo(star).select("doctor_id", "region_id", "region_name", "zone_name")
    return per_doc.join(geo, "doctor_id").groupBy("region_id", "region_name", "zone_name").agg(
        F.sum("ttm").alias("ttm"), F.sum("py").alias("py"))


def regional_scorecard(star: Star) -> DataFrame:
    """Per region: TTM revenue in crore, YoY growth, revenue rank and share of national TTM."""
    reg = rx_bands_by_region(star)
    reg = ranking.ordered(reg, [F.col("ttm").desc_nulls_last(), F.col("region_id").asc()], running=["ttm"])
    national = F.col("total_ttm")
    return ranking.tie_first(reg, "ttm", name="revenue_rank").select(
        "region_id", "region_name", "zone_name",
        money_round(F.col("ttm"), CRORE, 1).alias("ttm_rev_cr"),
        F.when(F.col("py") != 0, exact_round(F.col("ttm") - F.col("py"), F.col("py"), 1, 100)).alias("yoy_growth_pct"),
        "revenue_rank",
        exact_round(F.col("ttm"), national, 1, 100).alias("pct_of_national"),
    )


def portfolio_momentum(star: Star) -> DataFrame:
    """Monthly revenue in crore, month-on-month growth and a trailing 3-month average (partial at start)."""
    mp = views.monthly_portfolio(star)
    w = Window.orderBy("month_id")
    prev = F.lag("revenue").over(w)
    last3 = w.rowsBetween(-2, 0)
    return mp.select(
        "month_id",
        money_round(F.col("revenue"), CRORE, 2).alias("rev_cr"),
        F.when(prev != 0, exact_round(F.col("revenue") - prev, prev, 1, 100)).alias("mom_growth_pct"),
        exact_round(F.sum("revenue").over(last3), F.count("revenue").over(last3) * int(CRORE), 2).alias("rev_cr_ma3"),
    ).orderBy("month_id")


def zone_rollup(star: Star) -> DataFrame:
    """TTM revenue in crore and active doctors per zone, plus an 'ALL ZONES' total row."""
    per_doc = star.fact_prescriptions.filter(in_period(star.calendar.ttm)) \
        .groupBy("doctor_id").agg(F.sum("revenue").alias("revenue"))
    geo = views.doctor_geo(star).select("doctor_id", "zone_name")
    rolled = per_doc.join(geo, "doctor_id").rollup("zone_name").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("active_doctors"),
        F.grouping("zone_name").alias("g"))
    return rolled.select(
        F.when(F.col("g") == 1, F.lit("ALL ZONES")).otherwise(F.col("zone_name")).alias("zone"),
        money_round(F.col("revenue"), CRORE, 1).alias("ttm_rev_cr"),
        F.col("active_doctors").cast("long").alias("active_doctors"))


def weakest_share_cells(star: Star, below: float = 45, n: int = 15) -> DataFrame:
    """Region x TA cells with rounded share below ``below``, weakest first, ranked with ties."""
    cells = views.region_market_share(star).filter(F.col("market_share_pct") < below)
    top = cells.orderBy(F.col("market_share_pct").asc(), "region_id", "ta_id").limit(n)
    return top.select(
        "region_id", "region_name", "zone_name", "ta_id", "ta_name", "market_share_pct",
        F.rank().over(Window.orderBy("market_share_pct")).cast("int").alias("weakest_rank"),
    ).orderBy("market_share_pct", "region_id", "ta_id")


# ---------------------------------------------------------------- product and marketing

def product_rank_in_ta(star: Star) -> DataFrame:
    """Each product's TTM revenue and margin in crore, YoY growth and rank within its TA."""
    pp = views.product_performance(star)
    w = Window.partitionBy("ta_name").orderBy(F.col("ttm_revenue").desc_nulls_last())
    return pp.select(
        "product_id", "ta_name", "brand_name", "lifecycle_stage",
        money_round(F.col("ttm_revenue"), CRORE, 1).alias("ttm_rev_cr"),
        "yoy_growth_pct",
        money_round(F.col("ttm_margin"), CRORE, 1).alias("ttm_margin_cr"),
        F.rank().over(w).cast("int").alias("rank_in_ta"),
    )


def roi_ladder(star: Star) -> DataFrame:
    """Channels by rounded ROI with spend in crore and the running rounded budget share."""
    mr = views.marketing_roi(star)
    w = Window.orderBy(F.col("roi").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return mr.select(
        "channel",
        money_round(F.col("total_spend"), CRORE, 2).alias("spend_cr"),
        "roi", "budget_share_pct",
        F.round(F.sum(F.col("budget_share_pct").cast("decimal(10,1)")).over(w), 1).cast("double")
        .alias("cum_budget_share_pct"),
    )


def mix_shift(star: Star) -> DataFrame:
    """Each product's share of TTM and PY revenue and the shift between the unrounded shares."""
    cal = star.calendar
    m = F.col("month_id")
    per_prod = star.fact_prescriptions.filter(in_period(cal.months())).groupBy("product_id").agg(
        F.sum(F.when(m.isin(cal.ttm), F.col("revenue"))).alias("ttm"),
        F.sum(F.when(m.isin(cal.py), F.col("revenue"))).alias("py"))
    p = star.dim_product.select("product_id", "brand_name", "lifecycle_stage")
    out = per_prod.join(p, "product_id")
    # The catalogue is small, so whole-table windows give the portfolio totals in the same pass.
    whole = Window.partitionBy()
    t_ttm, t_py = F.sum("ttm").over(whole), F.sum("py").over(whole)
    return out.select(
        "product_id", "brand_name", "lifecycle_stage",
        exact_round(F.col("ttm"), t_ttm, 1, 100).alias("ttm_share_pct"),
        exact_round(F.col("py"), t_py, 1, 100).alias("py_share_pct"),
        exact_share_change(F.col("ttm"), t_ttm, F.col("py"), t_py).alias("share_shift_pts"),
    )


def voice_vs_market(star: Star) -> DataFrame:
    """Per product, all history: share of spend against share of our units (shares of whole facts)."""
    units = star.fact_prescriptions.groupBy("product_id").agg(F.sum("units_prescribed").alias("units"))
    spend = star.fact_marketing_spend.groupBy("product_id").agg(F.sum("spend").alias("spend"))
    # Shares use totals over the whole facts, taken per product first (a catalogue-sized table).
    whole = Window.partitionBy()
    units = units.withColumn("t_units", F.sum("units").over(whole))
    spend = spend.withColumn("t_spend", F.sum("spend").over(whole))
    t_units, t_spend = F.col("t_units"), F.col("t_spend")
    p = star.dim_product.select("product_id", "brand_name", "lifecycle_stage")
    out = units.join(spend, "product_id").join(p, "product_id")
    return out.select(
        "product_id", "brand_name", "lifecycle_stage",
        exact_round(F.col("spend"), t_spend, 1, 100).alias("share_of_voice_pct"),
        exact_round(F.col("units"), t_units, 1, 100).alias("share_of_market_pct"),
        exact_share_change(F.col("spend"), t_spend, F.col("units"), t_units).alias("sov_minus_som"),
    )


# ---------------------------------------------------------------- sales-force effectiveness

def rep_scorecard(star: Star, n: int = 30) -> DataFrame:
    """Active reps by territory TTM revenue: quartile (descending) and revenue percentile."""
    active = views.territory_kpi(star).filter(F.col("employment_status") == "Active")
    top = top_prefix(active, "ttm_revenue", "territory_id", n)
    n_all = F.col("rows_all")
    # Ascending rank = rows with a smaller value + 1.
    rank_asc = n_all - F.col("at_least") + 1
    pctile = F.when(n_all <= 1, F.lit(0.0)).otherwise(exact_round(rank_asc - 1, n_all - 1, 0, 100))
    return top.withColumn("group_rows", n_all).orderBy("position").select(
        "rep_id", "rep_name", "region_name", "experience_years", "n_doctors", "coverage_pct", "total_calls",
        money_round(F.col("ttm_revenue"), LAKH, 1).alias("ttm_rev_lakh"),
        ranking.ntile(4).alias("performance_quartile"),
        pctile.alias("revenue_percentile"),
    )


def coverage_gap_watchlist(star: Star, n: int = 20) -> DataFrame:
    """High-potential territories with bottom-quartile coverage, with their potential quartile."""
    tk = durable(views.territory_kpi(star))
    th = ranking.percentiles_of(tk, {"cov_p25": ("coverage_pct", 0.25), "panel_p50": ("total_panel", 0.5)})
    kept = tk.filter((F.col("coverage_pct") < th.select("cov_p25").scalar())
                     & (F.col("total_panel") > th.select("panel_p50").scalar()))
    n_kept = kept.select(F.count(F.lit(1))).scalar()
    top = kept.orderBy(F.col("total_panel").desc(), "territory_id").limit(n)
    w = Window.orderBy(F.col("total_panel").desc(), "territory_id")
    top = top.withColumns({"position": F.row_number().over(w), "group_rows": n_kept})
    return top.select(
        "territory_id", "region_name", "zone_name", "rep_name", "employment_status", "n_doctors",
        "coverage_pct",
        F.round(F.col("total_panel").cast("decimal(38,0)") / 1000, 1).cast("double").alias("panel_000"),
        ranking.ntile(4).alias("potential_quartile"),
    ).orderBy(F.col("panel_000").desc(), "territory_id")


def effort_by_doctor(star: Star) -> DataFrame:
    """Every dim_doctor doctor with all-history calls and units, each summed per doctor first."""
    calls = star.fact_sales_calls.groupBy("doctor_id").agg(F.sum("calls_made").alias("calls"))
    units = star.fact_prescriptions.groupBy("doctor_id").agg(F.sum("units_prescribed").alias("units"))
    d = star.dim_doctor.select("doctor_id", "patient_panel_size")
    out = d.join(calls, "doctor_id", "left").join(units, "doctor_id", "left")
    return out.select(
        "doctor_id", F.col("patient_panel_size").alias("panel"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"))


def call_decile_response(star: Star) -> DataFrame:
    """All doctors by call decile (NTILE ascending): count, mean calls and units per call."""
    eff = ranking.ordered(effort_by_doctor(star), [F.col("calls").asc(), F.col("doctor_id").asc()])
    dec = eff.withColumn("call_decile", ranking.ntile(10))
    return dec.groupBy("call_decile").agg(
        F.count(F.lit(1)).alias("doctors"),
        exact_round(F.sum("calls"), F.count(F.lit(1)), 1).alias("avg_calls"),
        exact_round(F.sum("units"), F.sum("calls"), 1).alias("rx_per_call"),
    )


def effort_correlation(star: Star) -> DataFrame:
    """corr(calls, units) and corr(calls, panel) across all doctors, all history (2 dp)."""
    eff = effort_by_doctor(star)
    return eff.agg(
        F.round(safe_corr("calls", "units"), 2).alias("corr_calls_vs_current_rx"),
        F.round(safe_corr("calls", "panel"), 2).alias("corr_calls_vs_potential"))



def _sql(select: str) -> str:
    return views.view_sql(select)


# SQL twins of the queries above, in DuckDB, over the raw tables.
TOP_PRESCRIBERS_SQL = _sql("""
SELECT CAST(rank() OVER (ORDER BY ttm_revenue DESC) AS INTEGER) AS rnk,
       CAST(ntile(10) OVER (ORDER BY ttm_revenue DESC, doctor_id) AS INTEGER) AS decile,
       doctor_id, specialty, region_name,
       round(ttm_revenue / 100000, 1)::DOUBLE AS ttm_rev_lakh,
       round(100 * ttm_revenue::DOUBLE / NULLIF(SUM(ttm_revenue) OVER (), 0), 3) AS pct_of_total,
       round(100 * SUM(ttm_revenue) OVER (ORDER BY ttm_revenue DESC)::DOUBLE / NULLIF(SUM(ttm_revenue) OVER (), 0), 1)
         AS cumulative_pct
FROM doctor_kpi ORDER BY ttm_revenue DESC, doctor_id LIMIT 25""")

REGION_LEADERS_SQL = _sql("""
SELECT region_id, region_name, doctor_id, specialty, round(ttm_revenue / 100000, 1)::DOUBLE AS ttm_rev_lakh
FROM doctor_kpi
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY ttm_revenue DESC, doctor_id) = 1""")

DECILE_MIGRATION_SQL = _sql("""
, docs AS (
  SELECT doctor_id,
         COALESCE(SUM(revenue) FILTER (WHERE month_id BETWEEN 202401 AND 202412), 0) AS ttm,
         COALESCE(SUM(revenue) FILTER (WHERE month_id BETWEEN 202301 AND 202312), 0) AS py
  FROM c_rx WHERE month_id IN (SELECT month_id FROM cal) GROUP BY doctor_id),
tiles AS (
  SELECT ntile(10) OVER (ORDER BY ttm DESC, doctor_id) AS td, ntile(10) OVER (ORDER BY py DESC, doctor_id) AS pd
  FROM docs)
SELECT CAST(pd - td AS INTEGER) AS deciles_improved, COUNT(*) AS doctors FROM tiles GROUP BY 1""")

HOSPITAL_RANKING_SQL = _sql("""
, ph AS (
  SELECT d.hospital_id, COUNT(DISTINCT d.doctor_id) AS affiliated_doctors, SUM(k.ttm_revenue) AS revenue
  FROM c_doctor d JOIN doctor_kpi k ON k.doctor_id = d.doctor_id
  WHERE d.hospital_id IS NOT NULL GROUP BY d.hospital_id)
SELECT h.hospital_id, h.hospital_name, h.hospital_type, r.region_name, h.bed_count,
       CAST(ph.affiliated_doctors AS BIGINT) AS affiliated_doctors,
       round(ph.revenue / 100000, 1)::DOUBLE AS ttm_rev_lakh,
       CAST(dense_rank() OVER (ORDER BY ph.revenue DESC) AS INTEGER) AS value_rank
FROM dim_hospital h JOIN dim_territory t ON t.territory_id = h.territory_id
JOIN dim_region r ON r.region_id = t.region_id JOIN ph ON ph.hospital_id = h.hospital_id
ORDER BY ph.revenue DESC, h.hospital_id LIMIT 15""")

REGIONAL_SCORECARD_SQL = _sql("""
, reg AS (
  SELECT g.region_id, g.region_name, g.zone_name,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202401 AND 202412) AS ttm,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202301 AND 202312) AS py
  FROM c_rx x JOIN doctor_geo g ON g.doctor_id = x.doctor_id
  WHERE x.month_id IN (SELECT month_id FROM cal) GROUP BY 1, 2, 3)
SELECT region_id, region_name, zone_name, round(ttm / 10000000, 1)::DOUBLE AS ttm_rev_cr,
       CASE WHEN py <> 0 THEN round(100 * (ttm - py)::DOUBLE / py::DOUBLE, 1) END AS yoy_growth_pct,
       CAST(rank() OVER (ORDER BY ttm DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       round(100 * ttm::DOUBLE / SUM(ttm::DOUBLE) OVER (), 1) AS pct_of_national
FROM reg""")

PORTFOLIO_MOMENTUM_SQL = _sql("""
SELECT month_id, round(revenue / 10000000, 2)::DOUBLE AS rev_cr,
       round(100 * (revenue - lag(revenue) OVER w)::DOUBLE / NULLIF(lag(revenue) OVER w, 0)::DOUBLE, 1) AS mom_growth_pct,
       round(AVG(revenue::DOUBLE) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 10000000, 2) AS rev_cr_ma3
FROM monthly_portfolio WINDOW w AS (ORDER BY month_id) ORDER BY month_id""")

ZONE_ROLLUP_SQL = _sql("""
, z AS (
  SELECT g.zone_name, x.doctor_id, x.revenue FROM c_rx x JOIN doctor_geo g ON g.doctor_id = x.doctor_id
  WHERE x.month_id BETWEEN 202401 AND 202412)
SELECT zone_name AS zone, round(SUM(revenue) / 10000000, 1)::DOUBLE AS ttm_rev_cr,
       COUNT(DISTINCT doctor_id) AS active_doctors FROM z GROUP BY zone_name
UNION ALL
SELECT 'ALL ZONES', round(SUM(revenue) / 10000000, 1)::DOUBLE, COUNT(DISTINCT doctor_id) FROM z""")

WEAKEST_SHARE_CELLS_SQL = _sql("""
SELECT region_id, region_name, zone_name, ta_id, ta_name, market_share_pct,
       CAST(rank() OVER (ORDER BY market_share_pct) AS INTEGER) AS weakest_rank
FROM region_market_share WHERE market_share_pct < 45
ORDER BY market_share_pct, region_id, ta_id LIMIT 15""")

PRODUCT_RANK_IN_TA_SQL = _sql("""
SELECT product_id, ta_name, brand_name, lifecycle_stage, round(ttm_revenue / 10000000, 1)::DOUBLE AS ttm_rev_cr,
       yoy_growth_pct, round(ttm_margin / 10000000, 1)::DOUBLE AS ttm_margin_cr,
       CAST(rank() OVER (PARTITION BY ta_name ORDER BY ttm_revenue DESC NULLS LAST) AS INTEGER) AS rank_in_ta
FROM product_performance""")

ROI_LADDER_SQL = _sql("""
SELECT channel, round(total_spend / 10000000, 2)::DOUBLE AS spend_cr, roi, budget_share_pct,
       round(SUM(budget_share_pct) OVER (ORDER BY roi NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS cum_budget_share_pct
FROM marketing_roi""")

MIX_SHIFT_SQL = _sql("""
, pr AS (
  SELECT x.product_id, p.brand_name, p.lifecycle_stage,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202401 AND 202412)::DOUBLE AS ttm,
         SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202301 AND 202312)::DOUBLE AS py
  FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id
  WHERE x.month_id IN (SELECT month_id FROM cal) GROUP BY 1, 2, 3)
SELECT product_id, brand_name, lifecycle_stage,
       round(100 * ttm / SUM(ttm) OVER (), 1) AS ttm_share_pct,
       round(100 * py / SUM(py) OVER (), 1) AS py_share_pct,
       round(100 * ttm / SUM(ttm) OVER () - 100 * py / SUM(py) OVER (), 1) AS share_shift_pts
FROM pr""")

VOICE_VS_MARKET_SQL = _sql("""
, u AS (SELECT product_id, SUM(units_prescribed)::DOUBLE AS units FROM c_rx GROUP BY 1),
s AS (SELECT product_id, SUM(spend)::DOUBLE AS spend FROM c_spend GROUP BY 1),
shares AS (
  SELECT u.product_id, 100 * u.units / (SELECT SUM(units) FROM u) AS som,
         100 * s.spend / (SELECT SUM(spend) FROM s) AS sov
  FROM u JOIN s ON s.product_id = u.product_id)
SELECT p.product_id, p.brand_name, p.lifecycle_stage, round(sov, 1) AS share_of_voice_pct,
       round(som, 1) AS share_of_market_pct, round(sov - som, 1) AS sov_minus_som
FROM shares JOIN dim_product p ON p.product_id = shares.product_id""")

REP_SCORECARD_SQL = _sql("""
SELECT rep_id, rep_name, region_name, experience_years, n_doctors, coverage_pct, total_calls,
       round(ttm_revenue / 100000, 1)::DOUBLE AS ttm_rev_lakh,
       CAST(ntile(4) OVER (ORDER BY ttm_revenue DESC, territory_id) AS INTEGER) AS performance_quartile,
       round(100 * percent_rank() OVER (ORDER BY ttm_revenue), 0) AS revenue_percentile
FROM territory_kpi WHERE employment_status = 'Active'
ORDER BY ttm_revenue DESC, territory_id LIMIT 30""")

COVERAGE_GAP_WATCHLIST_SQL = _sql("""
, th AS (SELECT quantile_cont(coverage_pct, 0.25) AS cov_p25, quantile_cont(total_panel, 0.5) AS panel_p50
         FROM territory_kpi),
kept AS (SELECT k.* FROM territory_kpi k, th WHERE k.coverage_pct < th.cov_p25 AND k.total_panel > th.panel_p50)
SELECT territory_id, region_name, zone_name, rep_name, employment_status, n_doctors, coverage_pct,
       round(total_panel / 1000, 1)::DOUBLE AS panel_000,
       CAST(ntile(4) OVER (ORDER BY total_panel DESC, territory_id) AS INTEGER) AS potential_quartile
FROM kept ORDER BY total_panel DESC, territory_id LIMIT 20""")

EFFORT_BY_DOCTOR_SQL_CTE = """
, eff AS (
  SELECT d.doctor_id, d.patient_panel_size AS panel, COALESCE(c.calls, 0) AS calls, COALESCE(u.units, 0) AS units
  FROM c_doctor d
  LEFT JOIN (SELECT doctor_id, SUM(calls_made) AS calls FROM c_calls GROUP BY 1) c ON c.doctor_id = d.doctor_id
  LEFT JOIN (SELECT doctor_id, SUM(units_prescribed) AS units FROM c_rx GROUP BY 1) u ON u.doctor_id = d.doctor_id)
"""

CALL_DECILE_RESPONSE_SQL = _sql(EFFORT_BY_DOCTOR_SQL_CTE + """
, dec AS (SELECT *, ntile(10) OVER (ORDER BY calls, doctor_id) AS call_decile FROM eff)
SELECT CAST(call_decile AS INTEGER) AS call_decile, COUNT(*) AS doctors, round(AVG(calls), 1) AS avg_calls,
       round(SUM(units)::DOUBLE / NULLIF(SUM(calls), 0), 1) AS rx_per_call
FROM dec GROUP BY call_decile""")

EFFORT_CORRELATION_SQL = _sql(EFFORT_BY_DOCTOR_SQL_CTE + """
SELECT round(CASE WHEN stddev_samp(calls) > 0 AND stddev_samp(units) > 0 THEN corr(calls, units) END, 2)
         AS corr_calls_vs_current_rx,
       round(CASE WHEN stddev_samp(calls) > 0 AND stddev_samp(panel) > 0 THEN corr(calls, panel) END, 2)
         AS corr_calls_vs_potential
FROM eff""")
