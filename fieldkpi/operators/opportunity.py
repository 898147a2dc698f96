"""Opportunity sizing: white space, share recapture, marketing reallocation,
the opportunity bridge and register, regional and product metrics, and the
doctor-level potential index and opportunity score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import in_period
from fieldkpi.functions import ranking
from fieldkpi.functions.stats import minmax_scale, pct, ratio, scaled
from fieldkpi.operators import diagnostics, views
from fieldkpi.operators.views import MONEY, view_sql
from fieldkpi.settings import (
    CRORE,
    DIGITAL,
    KOL,
    MARGIN_PER_CONVERSION,
    PRESSURED_TAS,
    PRESSURED_ZONES,
    PRINT,
)
from fieldkpi.sources.tables import Star, durable


def doctor_sales(star: Star) -> DataFrame:
    """TTM units and revenue and PY units of every doctor with prescriptions, known or not, written once.

    Operators below take it as ``sales``, so a job that runs several of them reads the prescriptions once.
    """
    cal = star.calendar
    now, before = F.col("month_id").isin(cal.ttm), F.col("month_id").isin(cal.py)
    return durable(star.fact_prescriptions.filter(in_period(cal.ttm + cal.py)).groupBy("doctor_id").agg(
        F.sum(F.when(now, F.col("units_prescribed"))).alias("ttm_units"), F.sum(F.when(now, F.col("revenue"))).alias("ttm_revenue"),
        F.sum(F.when(before, F.col("units_prescribed"))).alias("py_units")))


def doctor_white_space(star: Star, capture: float = 1.0, benchmark: float = 0.75, sales: DataFrame | None = None) -> DataFrame:
    """Per doctor: potential units against the specialty's P75 units per patient, and the gap's value.

    Specialties are trimmed and case-folded. The benchmark percentile is exact
    and computed per specialty from positions, so a specialty holding a third
    of all doctors is still spread over many tasks.
    """
    sales = doctor_sales(star) if sales is None else sales
    units = F.coalesce(F.col("ttm_units"), F.lit(0)).cast("long")
    ds = star.dim_doctor.join(sales, "doctor_id", "left").select(
        "doctor_id", "patient_panel_size", F.lower(F.trim(F.col("specialty"))).alias("spec"), units.alias("ttm_units"))
    ds = ds.withColumn("upp", ratio(F.col("ttm_units"), F.col("patient_panel_size")))
    p75 = ranking.percentiles(ds, "upp", {"p75": benchmark}, group="spec")
    out = ds.join(p75, "spec", "left")
    potential = F.col("patient_panel_size").cast("double") * F.col("p75")
    price = sales.select(ratio(F.sum("ttm_revenue"), F.sum("ttm_units"))).scalar()
    gap = F.greatest(potential - F.col("ttm_units"), F.lit(0.0)) * price * F.lit(capture)
    return durable(out.select(
        "doctor_id", "spec", potential.alias("potential_units"),
        ratio(F.col("ttm_units"), potential).alias("realisation"),
        F.when(potential.isNull(), F.lit(0.0)).otherwise(gap).alias("white_space_value")))


def white_space_total(star: Star, capture: float = 1.0, white_space: DataFrame | None = None) -> DataFrame:
    """Total white-space value in crore (0 without doctors).

    Here and below, ``white_space`` is a table like that of ``doctor_white_space``: one already
    computed, or the caller's own segment of doctors.
    """
    ws = doctor_white_space(star, capture=capture) if white_space is None else white_space
    return ws.agg((F.coalesce(F.sum("white_space_value"), F.lit(0.0)) / CRORE).alias("white_space_cr"))


def market_by_ta(star: Star) -> DataFrame:
    """Per TA, TTM: our and competitor units, unit share, average price and market size in crore."""
    ttm = star.calendar.ttm
    p = star.dim_product.select("product_id", "ta_id")
    ours = (star.fact_prescriptions.filter(in_period(ttm)).join(p, "product_id")
            .groupBy("ta_id").agg(F.sum("units_prescribed").alias("our_units"), F.sum("revenue").alias("our_rev")))
    comp = (star.fact_competitor_rx.filter(in_period(ttm)).groupBy("ta_id")
            .agg(F.sum("competitor_units").alias("comp_units")))
    ta = star.dim_therapeutic_area.select("ta_id", "ta_name")
    out = ours.join(comp, "ta_id").join(ta, "ta_id")
    price = ratio(F.col("our_rev"), F.col("our_units"))
    market = F.col("our_units") + F.col("comp_units")
    return out.select(
        "ta_id", "ta_name", F.col("our_units").cast("long"), F.col("comp_units").cast("long"),
        pct(F.col("our_units"), market).alias("share_pct"), price.alias("avg_price"),
        (market.cast("double") * price / CRORE).alias("market_size_cr"))


def share_recapture(star: Star, fraction: float = 0.5, zones=PRESSURED_ZONES, tas=PRESSURED_TAS) -> DataFrame:
    """Revenue from closing ``fraction`` of the share gap between pressured cells and the rest (TTM)."""
    cells = diagnostics.pressured_cells(star, star.calendar.ttm, zones, tas)
    pr = F.col("pressured")
    agg = cells.agg(
        F.sum(F.when(pr, F.col("our"))).alias("our_p"), F.sum(F.when(pr, F.col("rev"))).alias("rev_p"),
        F.sum(F.when(pr, F.col("comp"))).alias("comp_p"),
        F.sum(F.when(~pr, F.col("our"))).alias("our_r"), F.sum(F.when(~pr, F.col("comp"))).alias("comp_r"))
    our_p, comp_p = F.coalesce(F.col("our_p"), F.lit(0)), F.coalesce(F.col("comp_p"), F.lit(0))
    our_r, comp_r = F.coalesce(F.col("our_r"), F.lit(0)), F.coalesce(F.col("comp_r"), F.lit(0))
    cur = ratio(our_p, our_p + comp_p)
    rest = ratio(our_r, our_r + comp_r)
    target = cur + F.lit(fraction) * (rest - cur)
    incr = (our_p + comp_p).cast("double") * (target - cur)
    value = incr * ratio(F.col("rev_p"), our_p)
    return agg.select((cur * 100).alias("cur_share_pct"), (rest * 100).alias("rest_share_pct"),
                      (target * 100).alias("target_share_pct"), incr.alias("incr_units"), value.alias("value"))


def reallocation_uplift(star: Star, source: str = PRINT, dest: str = DIGITAL, fraction: float = 0.5,
                        margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """TTM margin gained by moving ``fraction`` of the source channel's spend to ``dest`` at current ROIs."""
    ch = views.spend_by_channel(star, star.calendar.ttm)
    by = ch.agg(
        F.sum(F.when(F.col("channel") == source, F.col("spend"))).alias("ss"),
        F.sum(F.when(F.col("channel") == source, F.col("conversions"))).alias("sc"),
        F.sum(F.when(F.col("channel") == dest, F.col("spend"))).alias("ds"),
        F.sum(F.when(F.col("channel") == dest, F.col("conversions"))).alias("dc"))
    s_roi = ratio(F.col("sc") * F.lit(margin), F.col("ss"))
    d_roi = ratio(F.col("dc") * F.lit(margin), F.col("ds"))
    return by.select(F.col("ss").cast(MONEY).alias("source_spend"), s_roi.alias("source_roi"), d_roi.alias("dest_roi"),
                     (F.lit(fraction) * F.col("ss").cast("double") * (d_roi - s_roi)).alias("uplift"))


def opportunity_bridge(star: Star, fraction: float = 0.5, white_space: DataFrame | None = None) -> DataFrame:
    """Current TTM revenue + white space + share recapture = addressable revenue, in crore, with bar bases."""
    ttm = star.fact_prescriptions.filter(in_period(star.calendar.ttm))
    current = ttm.select(F.sum("revenue").cast("double") / CRORE).scalar()
    ws = white_space_total(star, white_space=white_space).select("white_space_cr").scalar()
    sr = share_recapture(star, fraction).select(F.col("value") / CRORE).scalar()

    def step(order: int, name: str, value: Column, base: Column) -> Column:
        return F.struct(F.lit(order).alias("step_order"), F.lit(name).alias("step"),
                        value.cast("double").alias("value_cr"), base.cast("double").alias("base_cr"))

    steps = F.array(step(1, "Current revenue", current, F.lit(0.0)), step(2, "White space", ws, current),
                    step(3, "Share recapture", sr, current + ws),
                    step(4, "Addressable revenue", current + ws + sr, F.lit(0.0)))
    out = ttm.agg(F.count(F.lit(1)).alias("_n")).select(F.explode(steps).alias("s")).select("s.*")
    return out.withColumn("upside_pct", pct(ws + sr, current))


def region_metrics(star: Star, white_space: DataFrame | None = None) -> DataFrame:
    """Per region: TTM revenue, growth, TTM unit share and white space; regions missing an input drop out."""
    cal = star.calendar
    m = F.col("month_id")
    geo = views.doctor_geo(star).select("doctor_id", "region_id", "region_name", "zone_name")
    rx = star.fact_prescriptions.filter(in_period(cal.ttm + cal.py)).groupBy("doctor_id").agg(
        F.sum(F.when(m.isin(cal.ttm), F.col("revenue"))).alias("ttm_rev"),
        F.sum(F.when(m.isin(cal.py), F.col("revenue"))).alias("py_rev"),
        F.sum(F.when(m.isin(cal.ttm), F.col("units_prescribed"))).alias("our"))
    rx = rx.join(geo, "doctor_id").groupBy("region_id", "region_name", "zone_name").agg(
        F.sum("ttm_rev").alias("ttm_rev"), F.sum("py_rev").alias("py_rev"), F.sum("our").alias("our"))
    comp = (star.fact_competitor_rx.filter(in_period(cal.ttm)).groupBy("doctor_id")
            .agg(F.sum("competitor_units").alias("comp")).join(geo.select("doctor_id", "region_id"), "doctor_id")
            .groupBy("region_id").agg(F.sum("comp").alias("comp")))
    ws = doctor_white_space(star) if white_space is None else white_space
    ws = (ws.join(geo.select("doctor_id", "region_id"), "doctor_id")
          .groupBy("region_id").agg((F.sum("white_space_value") / CRORE).alias("white_space_cr")))
    out = (rx.filter(F.col("ttm_rev").isNotNull() & F.col("py_rev").isNotNull())
           .join(comp, "region_id").join(ws, "region_id"))
    return out.select(
        "region_id", "region_name", "zone_name", (F.col("ttm_rev").cast("double") / CRORE).alias("ttm_rev_cr"),
        pct(F.col("ttm_rev") - F.col("py_rev"), F.col("py_rev")).alias("growth_pct"),
        pct(F.col("our"), F.col("our") + F.col("comp")).alias("share_pct"), "white_space_cr")


def laggard_regions(star: Star, white_space: DataFrame | None = None) -> DataFrame:
    """Regions below the median share and the median growth, largest white space first."""
    rm = durable(region_metrics(star, white_space))  # read for the medians and again for the regions below them
    med = ranking.percentiles_of(rm, {"s": ("share_pct", 0.5), "g": ("growth_pct", 0.5)})
    kept = rm.filter((F.col("share_pct") < med.select("s").scalar()) & (F.col("growth_pct") < med.select("g").scalar()))
    kept = ranking.ordered(kept, [F.col("white_space_cr").desc(), F.col("region_id").asc()])
    return kept.select("region_id", "region_name", "share_pct", "growth_pct", "white_space_cr",
                       F.col(ranking.POSITION).cast("int").alias("rank_order"))


def top_white_space_regions(star: Star, n: int = 12) -> DataFrame:
    rm = region_metrics(star)
    return rm.orderBy(F.col("white_space_cr").desc(), F.col("region_id").asc()).limit(n).select(
        "region_id", "region_name", "zone_name", "white_space_cr", "ttm_rev_cr")


def product_metrics(star: Star) -> DataFrame:
    """Products sold in both TTM and PY: growth, list margin, TTM spend; best and worst grower flagged."""
    bands = views.rx_bands_by_product(star)
    p = star.dim_product.select("product_id", "ta_id", "brand_name", "lifecycle_stage", "unit_price", "cost_per_unit")
    ta = star.dim_therapeutic_area.select("ta_id", "ta_name")
    spend = (star.fact_marketing_spend.filter(in_period(star.calendar.ttm)).groupBy("product_id")
             .agg(F.sum("spend").alias("spend")))
    out = (p.join(bands.filter(F.col("ttm_revenue").isNotNull() & F.col("py_revenue").isNotNull()), "product_id")
           .join(ta, "ta_id", "left").join(spend, "product_id", "left"))
    growth = pct(F.col("ttm_revenue") - F.col("py_revenue"), F.col("py_revenue"))
    out = out.withColumn("growth_pct", growth)
    has = F.col("growth_pct").isNotNull()
    best = F.row_number().over(Window.orderBy(F.col("growth_pct").desc_nulls_last(), "product_id"))
    worst = F.row_number().over(Window.orderBy(F.col("growth_pct").asc_nulls_last(), "product_id"))
    return out.select(
        "product_id", "brand_name", "ta_name", "lifecycle_stage",
        (F.col("ttm_revenue").cast("double") / CRORE).alias("ttm_rev_cr"), F.col("ttm_units").cast("long"),
        "growth_pct", pct(F.col("unit_price") - F.col("cost_per_unit"), F.col("unit_price")).alias("margin_pct"),
        (F.coalesce(F.col("spend"), F.lit(0)).cast("double") / CRORE).alias("spend_cr"),
        (has & (best == 1)).alias("is_best"), (has & (worst == 1)).alias("is_worst"))


def recommended_mix(star: Star, source: str = PRINT, fraction: float = 0.5,
                    split: dict[str, float] | None = None, margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """TTM budget shares before and after moving ``fraction`` of the source channel's share to others."""
    split = split or {DIGITAL: 0.6, KOL: 0.4}
    ch = views.spend_by_channel(star, star.calendar.ttm)
    # A handful of channels: whole-table windows give the totals without another scan of the fact.
    whole = Window.partitionBy()
    ch = ch.withColumn("cur", pct(F.col("spend"), F.sum("spend").over(whole)))
    ch = ch.withColumn("moved", F.coalesce(F.sum(F.when(F.col("channel") == source, F.col("cur"))).over(whole),
                                           F.lit(0.0)) * F.lit(fraction))
    cur, move = F.col("cur"), F.col("moved")
    rec = F.when(F.col("channel") == source, cur - move)
    for name, w in split.items():
        rec = rec.when(F.col("channel") == name, cur + F.lit(w) * move)
    rec = rec.otherwise(cur)
    return ch.select("channel", F.col("spend").cast(MONEY).alias("spend"),
                     ratio(F.col("conversions") * F.lit(margin), F.col("spend")).alias("roi"),
                     cur.alias("cur_share_pct"), rec.alias("rec_share_pct"))


def opportunity_register(star: Star, fraction: float = 0.5, white_space: DataFrame | None = None) -> DataFrame:
    """The three sized levers in crore, rounded half to even to 1 dp."""
    ws = white_space_total(star, white_space=white_space).select("white_space_cr").scalar()
    sr = share_recapture(star, fraction).select(F.col("value") / CRORE).scalar()
    up = reallocation_uplift(star, fraction=fraction).select(F.col("uplift") / CRORE).scalar()
    def lever(name: str, kind: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("lever"), F.lit(kind).alias("type"),
                        F.bround(value.cast("double"), 1).alias("value_cr"))

    rows = F.array(lever("White space (under-served doctors)", "Revenue", ws),
                   lever("Share recapture (pressured zones/TAs)", "Revenue", sr),
                   lever("Marketing reallocation (Print→Digital)", "Margin", up))
    base = star.fact_prescriptions.agg(F.count(F.lit(1)).alias("_n"))
    return base.select(F.explode(rows).alias("r")).select("r.*")


def potential_index(star: Star, kol_uplift: float = 0.15) -> DataFrame:
    """Panel lifted for KOLs, min-max scaled over all doctors (0.5 everywhere for a constant)."""
    k = F.when(F.col("kol_flag") == F.lit(True), F.lit(1.0)).otherwise(F.lit(0.0))
    raw = star.dim_doctor.select("doctor_id", (F.col("patient_panel_size") * (1 + F.lit(kol_uplift) * k)).alias("raw"))
    return minmax_scale(raw, "raw", "potential_index")


def opportunity_score(star: Star, weights: dict[str, float] | None = None, cuts: tuple[float, float] = (0.8, 0.5),
                      white_space: DataFrame | None = None, sales: DataFrame | None = None) -> DataFrame:
    """0-100 doctor score from five min-max scaled components, priority tier and act-now flag."""
    w = weights or {"potential": 0.30, "headroom": 0.30, "momentum": 0.15, "accessibility": 0.15,
                    "competitive": 0.10}
    cal = star.calendar
    sales = doctor_sales(star) if sales is None else sales
    calls = views.calls_by_doctor(star, cal.ttm).select("doctor_id", "calls")
    comp = star.fact_competitor_rx.filter(in_period(cal.ttm)).groupBy("doctor_id").agg(
        F.sum("competitor_units").alias("comp"))
    pi = potential_index(star).select("doctor_id", "potential_index")
    ws = doctor_white_space(star, sales=sales) if white_space is None else white_space
    ws = ws.select("doctor_id", "white_space_value")

    def known(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    joined = (pi.join(sales, "doctor_id", "left").join(calls, "doctor_id", "left").join(comp, "doctor_id", "left")
              .join(ws, "doctor_id", "left")
              .select("doctor_id", known("calls").alias("ttm_calls"), "potential_index", "white_space_value",
                      (known("ttm_units") - known("py_units")).alias("momentum_raw"), known("comp").alias("comp_raw")))
    # One doctor-level frame feeds all bounds and percentiles below; materialise it once.
    df = durable(joined)
    raw = {"headroom": "white_space_value", "momentum": "momentum_raw", "accessibility": "ttm_calls",
           "competitive": "comp_raw"}
    bounds = df.agg(F.struct(*[F.min(F.col(c).cast("double")).alias(f"{k}_lo") for k, c in raw.items()],
                             *[F.max(F.col(c).cast("double")).alias(f"{k}_hi") for k, c in raw.items()])
                    .alias("b")).select("b").scalar()
    df = df.withColumns({k: scaled(F.col(c).cast("double"), bounds.getField(f"{k}_lo"), bounds.getField(f"{k}_hi"))
                         for k, c in raw.items()})
    score = F.lit(100.0) * (F.lit(w["potential"]) * F.col("potential_index") + F.lit(w["headroom"]) * F.col("headroom")
                            + F.lit(w["momentum"]) * F.col("momentum")
                            + F.lit(w["accessibility"]) * F.col("accessibility")
                            + F.lit(w["competitive"]) * F.col("competitive"))
    df = df.withColumn("opportunity_score", score)
    th = ranking.percentiles_of(df, {"hi": ("opportunity_score", cuts[0]), "mid": ("opportunity_score", cuts[1]),
                                     "calls": ("ttm_calls", 0.5)})
    med_calls = th.select("calls").scalar()
    tier = (F.when(F.col("opportunity_score") >= th.select("hi").scalar(), "P1")
            .when(F.col("opportunity_score") >= th.select("mid").scalar(), "P2").otherwise("P3"))
    return df.select("doctor_id", "opportunity_score", tier.alias("priority_tier"),
                     ((tier == "P1") & (F.col("ttm_calls") < med_calls)).alias("act_now"))


DOCTOR_WHITE_SPACE_SQL_CTE = """
, ds AS (SELECT *, lower(trim(specialty)) AS spec,
                CASE WHEN patient_panel_size <> 0 THEN ttm_units::DOUBLE / patient_panel_size END AS upp
         FROM doctor_summary),
p75 AS (SELECT spec, quantile_cont(upp, 0.75) AS p75 FROM ds WHERE upp IS NOT NULL GROUP BY spec),
price AS (SELECT SUM(revenue)::DOUBLE / NULLIF(SUM(units_prescribed), 0) AS price FROM c_rx
          WHERE month_id BETWEEN 202401 AND 202412),
dws AS (
  SELECT ds.doctor_id, ds.spec, ds.patient_panel_size * p75.p75 AS potential_units,
         ds.ttm_units / NULLIF(ds.patient_panel_size * p75.p75, 0) AS realisation,
         CASE WHEN p75.p75 IS NULL THEN 0.0
              ELSE greatest(ds.patient_panel_size * p75.p75 - ds.ttm_units, 0) * (SELECT price FROM price) * 1.0 END
           AS white_space_value
  FROM ds LEFT JOIN p75 ON p75.spec = ds.spec)
"""

DOCTOR_WHITE_SPACE_SQL = view_sql(DOCTOR_WHITE_SPACE_SQL_CTE + "SELECT * FROM dws")

WHITE_SPACE_TOTAL_SQL = view_sql(DOCTOR_WHITE_SPACE_SQL_CTE +
                                 "SELECT COALESCE(SUM(white_space_value), 0) / 1e7 AS white_space_cr FROM dws")

MARKET_BY_TA_SQL = view_sql("""
, o AS (SELECT p.ta_id, SUM(x.units_prescribed) AS our_units, SUM(x.revenue)::DOUBLE AS our_rev
        FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id
        WHERE x.month_id BETWEEN 202401 AND 202412 GROUP BY 1),
c AS (SELECT ta_id, SUM(competitor_units) AS comp_units FROM c_comp WHERE month_id BETWEEN 202401 AND 202412 GROUP BY 1)
SELECT o.ta_id, ta.ta_name, CAST(o.our_units AS BIGINT) AS our_units, CAST(c.comp_units AS BIGINT) AS comp_units,
       100.0 * o.our_units / NULLIF(o.our_units + c.comp_units, 0) AS share_pct,
       o.our_rev / NULLIF(o.our_units, 0) AS avg_price,
       (o.our_units + c.comp_units) * (o.our_rev / NULLIF(o.our_units, 0)) / 1e7 AS market_size_cr
FROM o JOIN c ON c.ta_id = o.ta_id JOIN dim_therapeutic_area ta ON ta.ta_id = o.ta_id""")

PRESSURED_TTM_SQL_CTE = """
, pc AS (
  SELECT g.zone_name IN ('Northern Plains') AND ta.ta_name IN ('Cardiometabolic', 'Respiratory') AS pr,
         x.units_prescribed AS our, x.revenue AS rev, 0 AS comp
  FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id JOIN dim_therapeutic_area ta ON ta.ta_id = p.ta_id
  JOIN doctor_geo g ON g.doctor_id = x.doctor_id WHERE x.month_id BETWEEN 202401 AND 202412
  UNION ALL
  SELECT g.zone_name IN ('Northern Plains') AND ta.ta_name IN ('Cardiometabolic', 'Respiratory'), 0, 0,
         c.competitor_units
  FROM c_comp c JOIN dim_therapeutic_area ta ON ta.ta_id = c.ta_id JOIN doctor_geo g ON g.doctor_id = c.doctor_id
  WHERE c.month_id BETWEEN 202401 AND 202412),
a AS (SELECT SUM(our) FILTER (WHERE pr)::DOUBLE AS our_p, SUM(rev) FILTER (WHERE pr)::DOUBLE AS rev_p,
             SUM(comp) FILTER (WHERE pr)::DOUBLE AS comp_p, SUM(our) FILTER (WHERE NOT pr)::DOUBLE AS our_r,
             SUM(comp) FILTER (WHERE NOT pr)::DOUBLE AS comp_r FROM pc),
sr AS (SELECT our_p / NULLIF(our_p + comp_p, 0) AS cur, our_r / NULLIF(our_r + comp_r, 0) AS rest,
              our_p + comp_p AS mkt, rev_p / NULLIF(our_p, 0) AS price FROM a)
"""

SHARE_RECAPTURE_SQL = view_sql(PRESSURED_TTM_SQL_CTE + """
SELECT 100 * cur AS cur_share_pct, 100 * rest AS rest_share_pct, 100 * (cur + 0.5 * (rest - cur)) AS target_share_pct,
       mkt * (0.5 * (rest - cur)) AS incr_units, mkt * (0.5 * (rest - cur)) * price AS value FROM sr""")

REALLOCATION_UPLIFT_SQL = view_sql("""
, ch AS (SELECT c.channel, SUM(s.spend) AS spend, SUM(s.conversions) AS conversions
         FROM c_spend s JOIN dim_campaign c ON c.campaign_id = s.campaign_id
         WHERE s.month_id BETWEEN 202401 AND 202412 GROUP BY 1),
r AS (SELECT (SELECT spend FROM ch WHERE channel = 'Print & Conferences') AS ss,
             (SELECT conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) FROM ch WHERE channel = 'Print & Conferences') AS sr,
             (SELECT conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) FROM ch WHERE channel = 'Digital & CME') AS dr)
SELECT CAST(ss AS DECIMAL(24,2)) AS source_spend, sr AS source_roi, dr AS dest_roi,
       0.5 * ss::DOUBLE * (dr - sr) AS uplift FROM r""")

PRODUCT_METRICS_SQL = view_sql("""
, s AS (SELECT product_id, SUM(spend) AS spend FROM c_spend WHERE month_id BETWEEN 202401 AND 202412 GROUP BY 1),
pm AS (
  SELECT p.product_id, p.brand_name, ta.ta_name, p.lifecycle_stage, b.ttm_revenue::DOUBLE / 1e7 AS ttm_rev_cr,
         CAST(b.ttm_units AS BIGINT) AS ttm_units,
         100 * (b.ttm_revenue - b.py_revenue)::DOUBLE / NULLIF(b.py_revenue::DOUBLE, 0) AS growth_pct,
         100 * (p.unit_price - p.cost_per_unit)::DOUBLE / NULLIF(p.unit_price::DOUBLE, 0) AS margin_pct,
         COALESCE(s.spend, 0)::DOUBLE / 1e7 AS spend_cr
  FROM dim_product p JOIN product_bands b ON b.product_id = p.product_id
  LEFT JOIN dim_therapeutic_area ta ON ta.ta_id = p.ta_id LEFT JOIN s ON s.product_id = p.product_id
  WHERE b.ttm_revenue IS NOT NULL AND b.py_revenue IS NOT NULL)
SELECT *, growth_pct IS NOT NULL AND row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, product_id) = 1 AS is_best,
       growth_pct IS NOT NULL AND row_number() OVER (ORDER BY growth_pct ASC NULLS LAST, product_id) = 1 AS is_worst
FROM pm""")

RECOMMENDED_MIX_SQL = view_sql("""
, ch AS (SELECT c.channel, SUM(s.spend) AS spend, SUM(s.conversions) AS conversions
         FROM c_spend s JOIN dim_campaign c ON c.campaign_id = s.campaign_id
         WHERE s.month_id BETWEEN 202401 AND 202412 GROUP BY 1),
cs AS (SELECT *, 100 * spend::DOUBLE / SUM(spend::DOUBLE) OVER () AS cur FROM ch),
mv AS (SELECT COALESCE(MAX(cur) FILTER (WHERE channel = 'Print & Conferences'), 0) * 0.5 AS move FROM cs)
SELECT channel, CAST(spend AS DECIMAL(24,2)) AS spend, conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) AS roi,
       cur AS cur_share_pct,
       CASE channel WHEN 'Print & Conferences' THEN cur - move WHEN 'Digital & CME' THEN cur + 0.6 * move
                    WHEN 'KOL Engagement' THEN cur + 0.4 * move ELSE cur END AS rec_share_pct
FROM cs, mv""")

POTENTIAL_INDEX_SQL = view_sql("""
, r AS (SELECT doctor_id, patient_panel_size * (1 + 0.15 * CASE WHEN kol_flag THEN 1 ELSE 0 END)::DOUBLE AS raw
        FROM c_doctor)
SELECT doctor_id, raw, CASE WHEN MAX(raw) OVER () - MIN(raw) OVER () < 1e-12 THEN 0.5
                            ELSE (raw - MIN(raw) OVER ()) / (MAX(raw) OVER () - MIN(raw) OVER ()) END AS potential_index
FROM r""")

OPPORTUNITY_BRIDGE_SQL = view_sql(DOCTOR_WHITE_SPACE_SQL_CTE + PRESSURED_TTM_SQL_CTE + """
, v AS (SELECT (SELECT SUM(revenue)::DOUBLE / 1e7 FROM c_rx WHERE month_id BETWEEN 202401 AND 202412) AS cur_cr,
               (SELECT COALESCE(SUM(white_space_value), 0) / 1e7 FROM dws) AS ws_cr,
               (SELECT mkt * (0.5 * (rest - cur)) * price / 1e7 FROM sr) AS sr_cr)
SELECT 1 AS step_order, 'Current revenue' AS step, cur_cr AS value_cr, 0.0::DOUBLE AS base_cr,
       100 * (ws_cr + sr_cr) / NULLIF(cur_cr, 0) AS upside_pct FROM v
UNION ALL SELECT 2, 'White space', ws_cr, cur_cr, 100 * (ws_cr + sr_cr) / NULLIF(cur_cr, 0) FROM v
UNION ALL SELECT 3, 'Share recapture', sr_cr, cur_cr + ws_cr, 100 * (ws_cr + sr_cr) / NULLIF(cur_cr, 0) FROM v
UNION ALL SELECT 4, 'Addressable revenue', cur_cr + ws_cr + sr_cr, 0.0, 100 * (ws_cr + sr_cr) / NULLIF(cur_cr, 0) FROM v""")

REGION_METRICS_SQL_CTE = DOCTOR_WHITE_SPACE_SQL_CTE + """
, rr AS (SELECT g.region_id, g.region_name, g.zone_name,
                SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202401 AND 202412)::DOUBLE AS ttm_rev,
                SUM(x.revenue) FILTER (WHERE x.month_id BETWEEN 202301 AND 202312)::DOUBLE AS py_rev,
                SUM(x.units_prescribed) FILTER (WHERE x.month_id BETWEEN 202401 AND 202412) AS our
         FROM c_rx x JOIN doctor_geo g ON g.doctor_id = x.doctor_id
         WHERE x.month_id BETWEEN 202301 AND 202412 GROUP BY 1, 2, 3),
cc AS (SELECT g.region_id, SUM(c.competitor_units) AS comp FROM c_comp c JOIN doctor_geo g ON g.doctor_id = c.doctor_id
       WHERE c.month_id BETWEEN 202401 AND 202412 GROUP BY 1),
ww AS (SELECT g.region_id, SUM(w.white_space_value) / 1e7 AS white_space_cr
       FROM dws w JOIN doctor_geo g ON g.doctor_id = w.doctor_id GROUP BY 1),
rm AS (SELECT rr.region_id, rr.region_name, rr.zone_name, rr.ttm_rev / 1e7 AS ttm_rev_cr,
              100 * (rr.ttm_rev - rr.py_rev) / NULLIF(rr.py_rev, 0) AS growth_pct,
              100.0 * rr.our / NULLIF(rr.our + cc.comp, 0) AS share_pct, ww.white_space_cr
       FROM rr JOIN cc ON cc.region_id = rr.region_id JOIN ww ON ww.region_id = rr.region_id
       WHERE rr.ttm_rev IS NOT NULL AND rr.py_rev IS NOT NULL)
"""

REGION_METRICS_SQL = view_sql(REGION_METRICS_SQL_CTE + "SELECT * FROM rm")

LAGGARD_REGIONS_SQL = view_sql(REGION_METRICS_SQL_CTE + """
, m AS (SELECT quantile_cont(share_pct, 0.5) AS sm, quantile_cont(growth_pct, 0.5) AS gm FROM rm)
SELECT region_id, region_name, share_pct, growth_pct, white_space_cr,
       CAST(row_number() OVER (ORDER BY white_space_cr DESC, region_id) AS INTEGER) AS rank_order
FROM rm, m WHERE share_pct < sm AND growth_pct < gm""")

TOP_WHITE_SPACE_REGIONS_SQL = view_sql(REGION_METRICS_SQL_CTE + """
SELECT region_id, region_name, zone_name, white_space_cr, ttm_rev_cr FROM rm
ORDER BY white_space_cr DESC, region_id LIMIT 12""")

OPPORTUNITY_SCORE_SQL_CTE = DOCTOR_WHITE_SPACE_SQL_CTE + """
, pi AS (SELECT doctor_id, patient_panel_size * (1 + 0.15 * CASE WHEN kol_flag THEN 1 ELSE 0 END)::DOUBLE AS raw
         FROM c_doctor),
pin AS (SELECT doctor_id, CASE WHEN MAX(raw) OVER () - MIN(raw) OVER () < 1e-12 THEN 0.5
                               ELSE (raw - MIN(raw) OVER ()) / (MAX(raw) OVER () - MIN(raw) OVER ()) END AS pidx FROM pi),
pyu AS (SELECT doctor_id, SUM(units_prescribed) AS py_units FROM c_rx WHERE month_id BETWEEN 202301 AND 202312 GROUP BY 1),
cpu AS (SELECT doctor_id, SUM(competitor_units) AS comp FROM c_comp WHERE month_id BETWEEN 202401 AND 202412 GROUP BY 1),
j AS (SELECT s.doctor_id, s.ttm_calls::DOUBLE AS calls, pin.pidx, w.white_space_value AS wsv,
             (s.ttm_units - COALESCE(pyu.py_units, 0))::DOUBLE AS mom, COALESCE(cpu.comp, 0)::DOUBLE AS comp
      FROM doctor_summary s LEFT JOIN pyu ON pyu.doctor_id = s.doctor_id LEFT JOIN cpu ON cpu.doctor_id = s.doctor_id
      LEFT JOIN pin ON pin.doctor_id = s.doctor_id LEFT JOIN dws w ON w.doctor_id = s.doctor_id),
b AS (SELECT MIN(wsv) AS a1, MAX(wsv) AS b1, MIN(mom) AS a2, MAX(mom) AS b2, MIN(calls) AS a3, MAX(calls) AS b3,
             MIN(comp) AS a4, MAX(comp) AS b4 FROM j),
sc AS (SELECT j.doctor_id, j.calls,
              100 * (0.30 * pidx
                     + 0.30 * CASE WHEN b1 - a1 < 1e-12 THEN 0.5 ELSE (wsv - a1) / (b1 - a1) END
                     + 0.15 * CASE WHEN b2 - a2 < 1e-12 THEN 0.5 ELSE (mom - a2) / (b2 - a2) END
                     + 0.15 * CASE WHEN b3 - a3 < 1e-12 THEN 0.5 ELSE (calls - a3) / (b3 - a3) END
                     + 0.10 * CASE WHEN b4 - a4 < 1e-12 THEN 0.5 ELSE (comp - a4) / (b4 - a4) END) AS score
       FROM j, b),
th AS (SELECT quantile_cont(score, 0.8) AS p80, quantile_cont(score, 0.5) AS p50, quantile_cont(calls, 0.5) AS cm FROM sc),
os AS (SELECT doctor_id, score AS opportunity_score,
              CASE WHEN score >= p80 THEN 'P1' WHEN score >= p50 THEN 'P2' ELSE 'P3' END AS priority_tier,
              score >= p80 AND calls < cm AS act_now
       FROM sc, th)
"""

OPPORTUNITY_SCORE_SQL = view_sql(OPPORTUNITY_SCORE_SQL_CTE + "SELECT * FROM os")
