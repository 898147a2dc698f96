"""Dashboard extracts and BI measures at a caller-chosen grain.

A measure's filter context becomes two arguments: ``by`` (grouping columns)
and ``where`` (a slicer, as a Column or SQL text). Each fact is summed to
``by`` on its own and the sums are then full-joined on ``by``; ratios are
taken from the summed parts. Asking for a column a fact cannot reach raises.

Field and dashboard measures also take a list of conditions: each filters the facts
that reach its columns, as slicers on a dashboard page do, and leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import in_period
from fieldkpi.functions.stats import pct, ratio
from fieldkpi.operators import opportunity, views
from fieldkpi.operators.views import MARGIN_SUM, MONEY, view_sql
from fieldkpi.settings import CRORE, MARGIN_PER_CONVERSION
from fieldkpi.sources.tables import Star

GEO_COLUMNS = ("doctor_id", "territory_id", "region_id", "region_name", "zone_id", "zone_name")


def _slice(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    return df.filter(F.expr(where) if isinstance(where, str) else where)


def _reaches(source: DataFrame, condition: Column | str) -> bool:
    """Whether the condition's columns are all among those of ``source``.

    Asked of an empty table, because a filter on ``source`` itself would also find columns that it has dropped.
    """
    try:
        source.sparkSession.createDataFrame([], source.schema).filter(condition).schema
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        return False
    return True


def in_context(sources: dict[str, DataFrame], where: Column | str | Sequence[Column | str] | None,
               measures: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Each source filtered by those conditions of ``where`` that it reaches; one that none reaches raises.

    ``measures`` are columns that are summed, not sliced by.
    """
    conditions = [] if where is None else [where] if isinstance(where, (str, Column)) else list(where)
    unused = list(conditions)
    out = {}
    for name, source in sources.items():
        reached = [c for c in conditions if _reaches(source.drop(*measures), c)]
        unused = [c for c in unused if not any(c is r for r in reached)]
        out[name] = reduce(DataFrame.filter, reached, source)
    if unused:
        raise ValueError(f"no source has the columns of these conditions: {[str(c) for c in unused]}")
    return out


def _require(by: Sequence[str], allowed: Sequence[str], what: str) -> None:
    bad = [c for c in by if c not in allowed]
    if bad:
        raise ValueError(f"{what} cannot be grouped by {bad}; allowed: {list(allowed)}")


def _full_join(parts: list[DataFrame], by: Sequence[str]) -> DataFrame:
    return reduce(lambda a, b: a.join(b, list(by), "full"), parts)


# ---------------------------------------------------------------- dashboard extracts

def monthly_revenue_extract(star: Star) -> DataFrame:
    """Revenue in crore for each month that has Rx rows."""
    return star.fact_prescriptions.groupBy("month_id").agg(
        (F.sum("revenue").cast("double") / CRORE).alias("revenue_cr"))


def product_revenue_extract(star: Star) -> DataFrame:
    """Every product with its TA and all-history revenue (NULL when unsold)."""
    per = star.fact_prescriptions.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    ta = star.dim_therapeutic_area.select("ta_id", "ta_name", "seasonality_profile")
    p = star.dim_product
    out = p.join(ta, "ta_id", "left").join(per, "product_id", "left")
    return out.select(*p.columns, "ta_name", "seasonality_profile", F.col("revenue").cast(MONEY).alias("revenue"),
                      (F.col("revenue").cast("double") / CRORE).alias("revenue_cr"))


def region_revenue_extract(star: Star) -> DataFrame:
    """All-history revenue per region and zone, through the doctor's territory."""
    per_doc = star.fact_prescriptions.groupBy("doctor_id").agg(F.sum("revenue").alias("revenue"))
    geo = views.doctor_geo(star).select("doctor_id", "region_id", "region_name", "zone_name")
    out = per_doc.join(geo, "doctor_id").groupBy("region_id", "region_name", "zone_name").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"))
    return out.withColumn("revenue_cr", F.col("revenue").cast("double") / CRORE)


def kpi_extract(star: Star, months: int = 12) -> DataFrame:
    """Text KPI rows: annual revenue in crore (latest ``months`` extract months), products, regions."""
    latest = monthly_revenue_extract(star).orderBy(F.col("month_id").desc()).limit(months)
    annual = latest.select(F.format_number(F.round(F.sum("revenue_cr"), 0), 0)).scalar()
    products = star.dim_product.select(F.count(F.lit(1)).cast("string")).scalar()
    regions = region_revenue_extract(star).agg(F.count(F.lit(1)).cast("string").alias("n"))
    rows = F.array(
        F.struct(F.lit("Annual revenue (₹ Cr)").alias("metric"), annual.alias("value")),
        F.struct(F.lit("Total Products").alias("metric"), products.alias("value")),
        F.struct(F.lit("Total Regions").alias("metric"), F.col("n").alias("value")))
    return regions.select(F.explode(rows).alias("r")).select("r.*")


# ---------------------------------------------------------------- measures

def sales_measures(star: Star, by: Sequence[str] = ("zone_name", "ta_id", "month_id"),
                   where: Column | str | None = None) -> DataFrame:
    """Revenue, units, new patients, gross margin and margin rate over rx_enriched at ``by``."""
    rx = _slice(views.rx_enriched(star), where)
    out = rx.groupBy(*by).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("units_prescribed").cast("long").alias("units"),
        F.sum("new_patient_count").cast("long").alias("new_patients"),
        F.sum("margin").cast(MARGIN_SUM).alias("gross_margin"))
    return out.withColumn("margin_pct", pct(F.col("gross_margin"), F.col("revenue")))


def time_measures(star: Star, by: Sequence[str] = ("product_id",), where: Column | str | None = None) -> DataFrame:
    """Per group and month: rolling 12-month revenue, same month last year, YoY ratio, 3-month mean.

    Revenue is first summed to (group, month), so each window partition holds at
    most one row per month, whatever the group's share of the fact.
    """
    rx = _slice(views.rx_enriched(star), where)
    g = rx.groupBy(*by, "month_id", "year", "month_num").agg(F.sum("revenue").alias("revenue"))
    g = g.withColumn("idx", F.col("year") * 12 + F.col("month_num"))
    w = Window.partitionBy(*by).orderBy("idx")
    ly = F.sum("revenue").over(w.rangeBetween(-12, -12))
    return g.select(
        *by, "month_id", F.col("revenue").cast(MONEY).alias("revenue"),
        F.sum("revenue").over(w.rangeBetween(-11, 0)).cast(MONEY).alias("rolling_12m"),
        ly.cast(MONEY).alias("same_month_ly"),
        F.when(ly != 0, ratio(F.col("revenue") - ly, ly)).alias("yoy_ratio"),
        F.avg(F.col("revenue").cast("double")).over(w.rangeBetween(-2, 0)).alias("avg_3m"))


MARKET_COLUMNS = ("doctor_id", "territory_id", "region_id", "zone_name", "ta_id", "month_id")


def market_measures(star: Star, by: Sequence[str] = ("region_id", "ta_id"),
                    where: Column | str | None = None) -> DataFrame:
    """Competitor units, unit share and market size in units, at a grain both facts reach."""
    _require(by, MARKET_COLUMNS, "market measures")
    rx = _slice(views.rx_enriched(star), where).groupBy(*by).agg(F.sum("units_prescribed").alias("units"))
    geo = views.doctor_geo(star)
    comp = _slice(star.fact_competitor_rx.join(geo, "doctor_id"), where).groupBy(*by).agg(
        F.sum("competitor_units").alias("competitor_units"))
    out = _full_join([rx, comp], by)
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    comp_u = F.coalesce(F.col("competitor_units"), F.lit(0)).cast("long")
    return out.select(*by, units.alias("units"), comp_u.alias("competitor_units"),
                      (units + comp_u).alias("market_units"), ratio(units, units + comp_u).alias("share"))


FIELD_COLUMNS = ("territory_id", "region_id", "region_name", "zone_id", "zone_name")


def field_measures(star: Star, by: Sequence[str] = ("territory_id",),
                   where: Column | str | Sequence[Column | str] | None = None) -> DataFrame:
    """Calls, adherence, Rx per call, doctor coverage and TTM revenue per rep, per geography.

    A condition on months filters calls and prescriptions; doctors and reps are counted all the same.
    """
    _require(by, FIELD_COLUMNS, "field measures")
    geo = views.doctor_geo(star)
    rgeo = star.dim_territory.select("territory_id", "region_id").join(
        star.dim_region.select("region_id", "region_name", "zone_id", "zone_name"), "region_id")
    sources = in_context({"calls": star.fact_sales_calls.drop("rep_id").join(geo, "doctor_id"), "rx": views.rx_enriched(star), "doctors": geo,
                          "reps": star.dim_sales_rep.select("rep_id", "territory_id").join(rgeo, "territory_id")}, where)
    per_doc = sources["calls"].groupBy(*by, "doctor_id").agg(
        F.sum("calls_made").alias("made"), F.sum("calls_planned").alias("planned"),
        F.max(F.col("calls_made") > 0).alias("covered"))
    c = per_doc.groupBy(*by).agg(F.sum("made").alias("calls_made"), F.sum("planned").alias("calls_planned"),
                                 F.count_if("covered").alias("doctors_covered"))
    rx = sources["rx"].groupBy(*by).agg(
        F.sum("units_prescribed").alias("units"),
        F.sum(F.when(F.col("month_id").isin(star.calendar.ttm), F.col("revenue"))).alias("ttm_revenue"))
    docs = sources["doctors"].groupBy(*by).agg(F.count_distinct("doctor_id").alias("doctors"))
    reps = sources["reps"].groupBy(*by).agg(F.count_distinct("rep_id").alias("reps"))
    out = _full_join([c, rx, docs, reps], by)

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return out.select(
        *by, z("calls_made").alias("calls_made"), z("calls_planned").alias("calls_planned"),
        ratio(z("calls_made"), z("calls_planned")).alias("adherence"), z("units").alias("units"),
        ratio(z("units"), z("calls_made")).alias("rx_per_call"), z("doctors").alias("doctors"),
        z("doctors_covered").alias("doctors_covered"),
        ratio(z("doctors_covered"), z("doctors")).alias("coverage"),
        ratio(F.coalesce(F.col("ttm_revenue"), F.lit(0)), z("reps")).alias("revenue_per_rep"))


MARKETING_COLUMNS = ("product_id", "region_id", "month_id")


def marketing_measures(star: Star, by: Sequence[str] = ("region_id",), where: Column | str | None = None,
                       margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """Spend, conversions, revenue, ROI, cost per conversion and spend-to-revenue at ``by``."""
    _require(by, MARKETING_COLUMNS, "marketing measures")
    s = _slice(star.fact_marketing_spend, where).groupBy(*by).agg(
        F.sum("spend").alias("spend"), F.sum("conversions").alias("conversions"))
    r = _slice(views.rx_enriched(star), where).groupBy(*by).agg(F.sum("revenue").alias("revenue"))
    out = _full_join([s, r], by)
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY)
    conv = F.coalesce(F.col("conversions"), F.lit(0)).cast("long")
    return out.select(*by, spend.alias("spend"), conv.alias("conversions"), F.col("revenue").cast(MONEY),
                      ratio(conv * F.lit(margin), spend).alias("roi"), ratio(spend, conv).alias("cost_per_conversion"),
                      ratio(spend, F.col("revenue")).alias("spend_to_revenue"))


PAGE_COLUMNS = ("month_id", "region_id", "region_name", "zone_id", "zone_name")
PAGE_SUMS = {"revenue": MONEY, "units": "long", "competitor_units": "long", "calls_made": "long", "spend": MONEY, "conversions": "long"}


def dashboard_measures(star: Star, by: Sequence[str] = ("region_id",), where: Column | str | Sequence[Column | str] | None = None,
                       margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """Sales, market, field and marketing measures side by side under one set of slicers.

    Each condition of ``where`` filters the facts that reach its columns: months and regions reach all four, therapeutic areas all
    but calls, products only prescriptions and spend. By default the page shows respiratory products in the TTM. Spend belongs to its own region, other rows
    to their doctor's. Every value of ``by`` found in any fact has a row, with sums of 0 where a fact has none.
    """
    _require(by, PAGE_COLUMNS, "dashboard measures")
    if where is None:
        where = [in_period(star.calendar.ttm), F.col("ta_name") == "Respiratory"]
    geo = views.doctor_geo(star)
    regions = star.dim_region.select("region_id", "region_name", "zone_id", "zone_name")
    areas = F.broadcast(star.dim_therapeutic_area.select("ta_id", "ta_name"))
    products = F.broadcast(star.dim_product.select("product_id", "ta_id"))
    facts = in_context({
        "rx": views.rx_enriched(star).withColumnRenamed("units_prescribed", "units").join(areas, "ta_id", "left"),
        "market": star.fact_competitor_rx.drop("extracted_at").join(geo, "doctor_id").join(areas, "ta_id", "left"),
        "calls": star.fact_sales_calls.drop("extracted_at").join(geo, "doctor_id"),
        "spend": star.fact_marketing_spend.drop("extracted_at").join(regions, "region_id").join(products, "product_id", "left").join(areas, "ta_id", "left"),
    }, where, measures=list(PAGE_SUMS))
    # Each fact is summed by itself, so that only the small sums are put side by side.
    sums = [fact.groupBy(*by).agg(*[F.sum(c).alias(c) for c in PAGE_SUMS if c in fact.columns]) for fact in facts.values()]
    page = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sums).groupBy(*by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in PAGE_SUMS.items()])
    return page.select(
        *by, "revenue", "units", "competitor_units", ratio("units", F.col("units") + F.col("competitor_units")).alias("share"), "calls_made",
        ratio("units", "calls_made").alias("rx_per_call"), "spend", "conversions", ratio(F.col("conversions") * F.lit(margin), "spend").alias("roi"))


def opportunity_measures(star: Star, by: Sequence[str] = ("region_id",)) -> DataFrame:
    """White space in crore, mean opportunity score and P1 doctor count per geography."""
    _require(by, GEO_COLUMNS, "opportunity measures")
    geo = views.doctor_geo(star)
    sales = opportunity.doctor_sales(star)
    per_doctor = opportunity.doctor_white_space(star, sales=sales)
    ws = per_doctor.join(geo, "doctor_id").groupBy(*by).agg(
        F.sum("white_space_value").alias("ws"))
    sc = opportunity.opportunity_score(star, white_space=per_doctor, sales=sales).join(geo, "doctor_id").groupBy(*by).agg(
        F.avg("opportunity_score").alias("avg_score"), F.count_if(F.col("priority_tier") == "P1").alias("p1"))
    out = _full_join([ws, sc], by)
    return out.select(*by, (F.coalesce(F.col("ws"), F.lit(0.0)) / CRORE).alias("white_space_cr"), "avg_score",
                      F.coalesce(F.col("p1"), F.lit(0)).cast("long").alias("p1_doctors"))


def coverage_rag(star: Star, by: Sequence[str] = ("territory_id",), green: float = 0.85,
                 amber: float = 0.70) -> DataFrame:
    """Green, amber or red coverage status per geography; NULL coverage counts as 0 (red)."""
    fm = field_measures(star, by)
    cov = F.coalesce(F.col("coverage"), F.lit(0.0))
    rag = F.when(cov >= green, "green").when(cov >= amber, "amber").otherwise("red")
    return fm.select(*by, "coverage", rag.alias("rag"))


# Drill hierarchies: the rollup columns from the top level down, and each level's name.
HIERARCHIES = {
    "geography": (("zone_name", "zone"), ("region_id", "region"), ("territory_id", "territory")),
    "date": (("year", "year"), ("quarter", "quarter"), ("month_id", "month")),
    "product": (("ta_id", "ta"), ("product_id", "product")),
}


def drill(star: Star, hierarchy: str = "geography", where: Column | str | None = None) -> DataFrame:
    """Revenue, units and gross margin at every level of a hierarchy, with a grand total.

    Prescriptions are summed to the lowest level first, and only those sums are rolled up; ``level`` names the deepest grouped column
    ('all' for the total). Each level's sums equal the sums of its children.
    """
    levels = HIERARCHIES[hierarchy]
    cols = [c for c, _ in levels]
    lowest = _slice(views.rx_enriched(star), where).groupBy(*cols).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("units_prescribed").alias("units"),
        F.sum("margin").cast(MARGIN_SUM).alias("margin"))
    rolled = lowest.rollup(*cols).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("units").cast("long").alias("units"),
        F.sum("margin").cast(MARGIN_SUM).alias("gross_margin"), F.grouping_id(*cols).alias("gid"))
    level = F.lit("all")
    for depth in range(len(cols)):
        # grouping_id has a 1 bit for every rolled-up column, the last column in the lowest bit.
        gid = (1 << (len(cols) - depth - 1)) - 1
        level = F.when(F.col("gid") == gid, F.lit(levels[depth][1])).otherwise(level)
    return rolled.select(level.alias("level"), *cols, "revenue", "units", "gross_margin")


def geo_drill(star: Star) -> DataFrame:
    """Revenue, units and gross margin at territory, region, zone and total level (a rollup)."""
    return drill(star, "geography")


MONTHLY_REVENUE_EXTRACT_SQL = view_sql(
    "SELECT month_id, SUM(revenue)::DOUBLE / 1e7 AS revenue_cr FROM c_rx GROUP BY month_id")

PRODUCT_REVENUE_EXTRACT_SQL = view_sql("""
, pr AS (SELECT product_id, SUM(revenue) AS revenue FROM c_rx GROUP BY 1)
SELECT p.*, ta.ta_name, ta.seasonality_profile, CAST(pr.revenue AS DECIMAL(24,2)) AS revenue,
       pr.revenue::DOUBLE / 1e7 AS revenue_cr
FROM dim_product p LEFT JOIN dim_therapeutic_area ta ON ta.ta_id = p.ta_id LEFT JOIN pr ON pr.product_id = p.product_id""")

REGION_REVENUE_EXTRACT_SQL = view_sql("""
SELECT g.region_id, g.region_name, g.zone_name, CAST(SUM(x.revenue) AS DECIMAL(24,2)) AS revenue,
       SUM(x.revenue)::DOUBLE / 1e7 AS revenue_cr
FROM c_rx x JOIN doctor_geo g ON g.doctor_id = x.doctor_id GROUP BY 1, 2, 3""")

SALES_MEASURES_SQL = view_sql("""
SELECT zone_name, ta_id, month_id, CAST(SUM(revenue) AS DECIMAL(24,2)) AS revenue,
       CAST(SUM(units_prescribed) AS BIGINT) AS units, CAST(SUM(new_patient_count) AS BIGINT) AS new_patients,
       CAST(SUM(margin) AS DECIMAL(32,2)) AS gross_margin,
       100 * SUM(margin)::DOUBLE / NULLIF(SUM(revenue)::DOUBLE, 0) AS margin_pct
FROM rx_enriched GROUP BY 1, 2, 3""")

TIME_MEASURES_SQL = view_sql("""
, g AS (SELECT product_id, month_id, year * 12 + month_num AS idx, SUM(revenue) AS revenue
        FROM rx_enriched GROUP BY 1, 2, 3)
SELECT a.product_id, a.month_id, CAST(a.revenue AS DECIMAL(24,2)) AS revenue,
       CAST((SELECT SUM(b.revenue) FROM g b WHERE b.product_id = a.product_id AND b.idx BETWEEN a.idx - 11 AND a.idx)
            AS DECIMAL(24,2)) AS rolling_12m,
       CAST(ly.revenue AS DECIMAL(24,2)) AS same_month_ly,
       (a.revenue - ly.revenue)::DOUBLE / NULLIF(ly.revenue, 0)::DOUBLE AS yoy_ratio,
       (SELECT AVG(b.revenue::DOUBLE) FROM g b WHERE b.product_id = a.product_id AND b.idx BETWEEN a.idx - 2 AND a.idx)
         AS avg_3m
FROM g a LEFT JOIN g ly ON ly.product_id = a.product_id AND ly.idx = a.idx - 12""")

MARKET_MEASURES_SQL = view_sql("""
, r AS (SELECT region_id, ta_id, SUM(units_prescribed) AS units FROM rx_enriched GROUP BY 1, 2),
c AS (SELECT g.region_id, c.ta_id, SUM(c.competitor_units) AS competitor_units
      FROM c_comp c JOIN doctor_geo g ON g.doctor_id = c.doctor_id GROUP BY 1, 2),
j AS (SELECT COALESCE(r.region_id, c.region_id) AS region_id, COALESCE(r.ta_id, c.ta_id) AS ta_id,
             CAST(COALESCE(r.units, 0) AS BIGINT) AS units, CAST(COALESCE(c.competitor_units, 0) AS BIGINT) AS cu
      FROM r FULL JOIN c ON c.region_id = r.region_id AND c.ta_id = r.ta_id)
SELECT region_id, ta_id, units, cu AS competitor_units, units + cu AS market_units,
       units::DOUBLE / NULLIF(units + cu, 0) AS share FROM j""")

FIELD_MEASURES_SQL = view_sql("""
, c AS (SELECT g.territory_id, SUM(c.calls_made) AS calls_made, SUM(c.calls_planned) AS calls_planned,
               COUNT(DISTINCT c.doctor_id) FILTER (WHERE c.calls_made > 0) AS doctors_covered
        FROM c_calls c JOIN doctor_geo g ON g.doctor_id = c.doctor_id GROUP BY 1),
r AS (SELECT territory_id, SUM(units_prescribed) AS units,
             SUM(revenue) FILTER (WHERE month_id BETWEEN 202401 AND 202412) AS ttm_revenue FROM rx_enriched GROUP BY 1),
d AS (SELECT territory_id, COUNT(DISTINCT doctor_id) AS doctors FROM doctor_geo GROUP BY 1),
p AS (SELECT s.territory_id, COUNT(DISTINCT s.rep_id) AS reps FROM dim_sales_rep s
      JOIN dim_territory t ON t.territory_id = s.territory_id JOIN dim_region rg ON rg.region_id = t.region_id GROUP BY 1),
k AS (SELECT territory_id FROM c UNION SELECT territory_id FROM r UNION SELECT territory_id FROM d
      UNION SELECT territory_id FROM p)
SELECT k.territory_id, CAST(COALESCE(c.calls_made, 0) AS BIGINT) AS calls_made,
       CAST(COALESCE(c.calls_planned, 0) AS BIGINT) AS calls_planned,
       COALESCE(c.calls_made, 0)::DOUBLE / NULLIF(COALESCE(c.calls_planned, 0), 0) AS adherence,
       CAST(COALESCE(r.units, 0) AS BIGINT) AS units,
       COALESCE(r.units, 0)::DOUBLE / NULLIF(COALESCE(c.calls_made, 0), 0) AS rx_per_call,
       CAST(COALESCE(d.doctors, 0) AS BIGINT) AS doctors, CAST(COALESCE(c.doctors_covered, 0) AS BIGINT) AS doctors_covered,
       COALESCE(c.doctors_covered, 0)::DOUBLE / NULLIF(COALESCE(d.doctors, 0), 0) AS coverage,
       COALESCE(r.ttm_revenue, 0)::DOUBLE / NULLIF(COALESCE(p.reps, 0), 0) AS revenue_per_rep
FROM k LEFT JOIN c ON c.territory_id = k.territory_id LEFT JOIN r ON r.territory_id = k.territory_id
LEFT JOIN d ON d.territory_id = k.territory_id LEFT JOIN p ON p.territory_id = k.territory_id""")

MARKETING_MEASURES_SQL = view_sql("""
, s AS (SELECT region_id, SUM(spend) AS spend, SUM(conversions) AS conversions FROM c_spend GROUP BY 1),
r AS (SELECT region_id, SUM(revenue) AS revenue FROM rx_enriched GROUP BY 1),
j AS (SELECT COALESCE(s.region_id, r.region_id) AS region_id, CAST(COALESCE(s.spend, 0) AS DECIMAL(24,2)) AS spend,
             CAST(COALESCE(s.conversions, 0) AS BIGINT) AS conversions, CAST(r.revenue AS DECIMAL(24,2)) AS revenue
      FROM s FULL JOIN r ON r.region_id = s.region_id)
SELECT region_id, spend, conversions, revenue, conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) AS roi,
       spend::DOUBLE / NULLIF(conversions, 0) AS cost_per_conversion,
       spend::DOUBLE / NULLIF(revenue::DOUBLE, 0) AS spend_to_revenue FROM j""")

DASHBOARD_MEASURES_SQL = view_sql("""
, f AS (
  SELECT x.region_id, x.revenue, x.units_prescribed AS units, 0 AS comp, 0 AS calls, 0 AS spend, 0 AS conv
  FROM rx_enriched x JOIN dim_therapeutic_area a ON a.ta_id = x.ta_id
  WHERE a.ta_name = 'Respiratory' AND x.month_id BETWEEN 202401 AND 202412
  UNION ALL SELECT g.region_id, 0, 0, c.competitor_units, 0, 0, 0
  FROM c_comp c JOIN doctor_geo g ON g.doctor_id = c.doctor_id JOIN dim_therapeutic_area a ON a.ta_id = c.ta_id
  WHERE a.ta_name = 'Respiratory' AND c.month_id BETWEEN 202401 AND 202412
  UNION ALL SELECT g.region_id, 0, 0, 0, c.calls_made, 0, 0
  FROM c_calls c JOIN doctor_geo g ON g.doctor_id = c.doctor_id WHERE c.month_id BETWEEN 202401 AND 202412
  UNION ALL SELECT s.region_id, 0, 0, 0, 0, s.spend, s.conversions
  FROM c_spend s JOIN dim_region r ON r.region_id = s.region_id JOIN dim_product p ON p.product_id = s.product_id
  JOIN dim_therapeutic_area a ON a.ta_id = p.ta_id WHERE a.ta_name = 'Respiratory' AND s.month_id BETWEEN 202401 AND 202412),
p AS (SELECT region_id, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(24,2)) AS revenue, CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units,
             CAST(COALESCE(SUM(comp), 0) AS BIGINT) AS competitor_units, CAST(COALESCE(SUM(calls), 0) AS BIGINT) AS calls_made,
             CAST(COALESCE(SUM(spend), 0) AS DECIMAL(24,2)) AS spend, CAST(COALESCE(SUM(conv), 0) AS BIGINT) AS conversions
      FROM f GROUP BY 1)
SELECT region_id, revenue, units, competitor_units, units::DOUBLE / NULLIF(units + competitor_units, 0) AS share, calls_made,
       units::DOUBLE / NULLIF(calls_made, 0) AS rx_per_call, spend, conversions, conversions * 5000.0 / NULLIF(spend::DOUBLE, 0) AS roi
FROM p""")

GEO_DRILL_SQL = view_sql("""
SELECT CASE GROUPING(zone_name, region_id, territory_id) WHEN 0 THEN 'territory' WHEN 1 THEN 'region'
            WHEN 3 THEN 'zone' ELSE 'all' END AS level,
       zone_name, region_id, territory_id, CAST(SUM(revenue) AS DECIMAL(24,2)) AS revenue,
       CAST(SUM(units_prescribed) AS BIGINT) AS units, CAST(SUM(margin) AS DECIMAL(32,2)) AS gross_margin
FROM rx_enriched GROUP BY ROLLUP (zone_name, region_id, territory_id)""")

COVERAGE_RAG_SQL = ("SELECT territory_id, coverage, CASE WHEN COALESCE(coverage, 0) >= 0.85 THEN 'green' "
                    "WHEN COALESCE(coverage, 0) >= 0.70 THEN 'amber' ELSE 'red' END AS rag FROM ("
                    + FIELD_MEASURES_SQL + ")")

DATE_DRILL_SQL = view_sql("""
SELECT CASE GROUPING(year, quarter, month_id) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month_id, CAST(SUM(revenue) AS DECIMAL(24,2)) AS revenue,
       CAST(SUM(units_prescribed) AS BIGINT) AS units, CAST(SUM(margin) AS DECIMAL(32,2)) AS gross_margin
FROM rx_enriched GROUP BY ROLLUP (year, quarter, month_id)""")

PRODUCT_DRILL_SQL = view_sql("""
SELECT CASE GROUPING(ta_id, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'ta' ELSE 'all' END AS level,
       ta_id, product_id, CAST(SUM(revenue) AS DECIMAL(24,2)) AS revenue,
       CAST(SUM(units_prescribed) AS BIGINT) AS units, CAST(SUM(margin) AS DECIMAL(32,2)) AS gross_margin
FROM rx_enriched GROUP BY ROLLUP (ta_id, product_id)""")

OPPORTUNITY_MEASURES_SQL = view_sql(opportunity.OPPORTUNITY_SCORE_SQL_CTE + """
, wsr AS (SELECT g.region_id, SUM(w.white_space_value) AS ws FROM dws w JOIN doctor_geo g ON g.doctor_id = w.doctor_id
          GROUP BY 1),
scr AS (SELECT g.region_id, AVG(o.opportunity_score) AS avg_score, COUNT(*) FILTER (WHERE o.priority_tier = 'P1') AS p1
        FROM os o JOIN doctor_geo g ON g.doctor_id = o.doctor_id GROUP BY 1)
SELECT COALESCE(wsr.region_id, scr.region_id) AS region_id, COALESCE(wsr.ws, 0) / 1e7 AS white_space_cr,
       scr.avg_score, CAST(COALESCE(scr.p1, 0) AS BIGINT) AS p1_doctors
FROM wsr FULL JOIN scr ON scr.region_id = wsr.region_id""")
