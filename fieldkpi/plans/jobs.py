"""Batch jobs that write outputs: clean, validate, publish, and the report jobs.

Each job takes a Spark session, the folder of raw extracts and an output
root (default: under the session's warehouse folder), writes its tables as a
committed snapshot (see ``fieldkpi.sources.snapshots``) and returns the small
summary DataFrame the job reports, read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkpi.functions import ranking
from fieldkpi.functions.calendar import build_calendar
from fieldkpi.operators import activity, arrivals, clean, diagnostics, measures, opportunity, planning, quality, routines, segmentation, views
from fieldkpi.settings import DEFAULT_CALENDAR, Calendar
from fieldkpi.sources.schemas import FACT_GRAINS, FACT_KEYS
from fieldkpi.sources.snapshots import default_root, latest_snapshot, read_snapshot_table, snapshot_path, write_snapshot
from fieldkpi.plans.sql_functions import register_sql_functions
from fieldkpi.plans.star import load_clean_star, materialized_clean_star
from fieldkpi.sources.tables import Star, durable, read_star


class ChecksFailed(RuntimeError):
    """Raised by ``validate`` when a check fails and the caller asked to stop."""


def clean_tables(spark: SparkSession, data_dir: str, root: str | None = None,
                 calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Clean all twelve tables, write them with their declared columns in order, report rows kept and dropped."""
    root = root or default_root(spark)
    raw = read_star(spark, data_dir, calendar=calendar)
    cleaned = clean.clean_star(raw)
    sid = write_snapshot(spark, root, "clean", clean.declared_columns(cleaned))
    written = Star(**{name: spark.read.parquet(snapshot_path(root, "clean", sid, name))
                      for name in cleaned.tables()}, calendar=calendar)
    counts = clean.clean_counts(raw, written)
    sid = write_snapshot(spark, root, "clean_counts", {"clean_counts": counts})
    return read_snapshot_table(spark, root, "clean_counts", "clean_counts", sid)


def validate_tables(spark: SparkSession, data_dir: str, root: str | None = None, *,
                    fail: bool = False, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Clean, run every check on the cleaned tables, write the report; optionally raise on a failure."""
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir, calendar=calendar)
    report = quality.summarize_checks(quality.run_checks(star))
    sid = write_snapshot(spark, root, "checks", {"check_report": report})
    out = read_snapshot_table(spark, root, "checks", "check_report", sid)
    if fail and not out.filter((F.col("check_name") == "all") & F.col("passed")).count():
        raise ChecksFailed("one or more data-quality checks failed")
    return out


def assign_fact_keys(star: Star) -> DataFrame:
    """Dense 1..n serial key per cleaned fact, ascending in its grain, as (fact, fact_key, grain_1..3)."""
    parts = []
    for table, grain in FACT_GRAINS.items():
        g = getattr(star, table).select(*[F.col(c).alias(f"grain_{i + 1}") for i, c in enumerate(grain)])
        parts.append(g.withColumn("fact", F.lit(table)))
    facts = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    o = ranking.ordered(facts, [F.col("grain_1").asc(), F.col("grain_2").asc(), F.col("grain_3").asc()],
                        group="fact")
    return o.select("fact", F.col("position").alias("fact_key"), "grain_1", "grain_2",
                    F.col("grain_3").cast("int").alias("grain_3"))


def with_fact_key(star: Star, table: str) -> DataFrame:
    """The cleaned fact with its serial key, ascending in the grain, as the first column."""
    return ranking.with_serial_key(getattr(star, table), FACT_KEYS[table], [F.col(c).asc() for c in FACT_GRAINS[table]])


VIEW_BUILDERS = {
    "period_flags": views.periods,
    "rx_enriched": views.rx_enriched,
    "doctor_kpi": views.doctor_kpi,
    "territory_kpi": views.territory_kpi,
    "product_performance": views.product_performance,
    "region_market_share": views.region_market_share,
    "marketing_roi": views.marketing_roi,
    "monthly_portfolio": views.monthly_portfolio,
}


# The one KPI view of a fact's size: it stays a query over the published tables.
RX_ENRICHED_VIEW = """
SELECT doctor_id, product_id, month_id, units_prescribed, revenue, new_patient_count,
       CAST(units_prescribed * (unit_price - cost_per_unit) AS DECIMAL(22,2)) AS margin, brand_name, ta_id,
       lifecycle_stage, specialty, kol_flag, territory_id, region_id, region_name, zone_id, zone_name,
       year, quarter, month_num, fiscal_year
FROM {database}.fact_prescriptions
JOIN (SELECT product_id, brand_name, ta_id, lifecycle_stage, unit_price, cost_per_unit FROM {database}.dim_product)
     USING (product_id)
JOIN (SELECT doctor_id, specialty, kol_flag, territory_id FROM {database}.dim_doctor) USING (doctor_id)
JOIN (SELECT territory_id, region_id FROM {database}.dim_territory) USING (territory_id)
JOIN (SELECT region_id, region_name, zone_id, zone_name FROM {database}.dim_region) USING (region_id)
JOIN (SELECT month_id, year, quarter, month_num, fiscal_year FROM {database}.dim_month) USING (month_id)"""


def published_database(spark: SparkSession, name: str = "fieldkpi_published") -> str:
    """The database that holds the newest published tables and KPI views; ``USE`` it to query them by name."""
    return spark.catalog.getDatabase(name).description


def publish_warehouse(spark: SparkSession, data_dir: str, root: str | None = None, *,
                      database: str = "fieldkpi_published", calendar: Calendar = DEFAULT_CALENDAR,
                      sql_functions: bool = True) -> DataFrame:
    """Publish calendar, dimensions, keyed facts and KPI views together, with statistics.

    Every run builds a database of its own: thirteen external tables over one committed
    snapshot, analysed, and the eight KPI views, which any later session can query.
    ``database`` only names the newest such database in its comment (see
    ``published_database``). Setting that comment is the last step and the only one that
    readers notice, so they see the old set or the new set, and a run stopped midway
    changes nothing for them. The KPI views and the SQL table functions
    fn_top_doctors, fn_top_hospitals and fn_underserved_territories are also registered
    in this session.
    """
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir, calendar=calendar)
    tables = {"dim_month": build_calendar(spark, calendar)}
    tables.update({name: df for name, df in clean.declared_columns(star).items() if name.startswith("dim_")})
    tables.update({name: with_fact_key(star, name) for name in FACT_GRAINS})
    sid = write_snapshot(spark, root, "published", tables)

    own = f"{database}_{sid.replace('-', '_').lower()}"
    spark.sql(f"CREATE DATABASE {own}")
    for name in tables:
        path = snapshot_path(root, "published", sid, name)
        spark.sql(f"CREATE TABLE {own}.{name} USING parquet LOCATION '{path}'")
        spark.sql(f"ANALYZE TABLE {own}.{name} COMPUTE STATISTICS FOR ALL COLUMNS")
    published = Star(**{name: spark.table(f"{own}.{name}").drop(FACT_KEYS.get(name, "_none"))
                        for name in tables if name != "dim_month"}, calendar=calendar)
    results = {view: build(published) for view, build in VIEW_BUILDERS.items() if view != "rx_enriched"}
    kpis = write_snapshot(spark, root, "published_kpis", results)
    for view in results:
        path = snapshot_path(root, "published_kpis", kpis, view)
        spark.sql(f"CREATE VIEW {own}.{view} AS SELECT * FROM parquet.`{path}`")
    spark.sql(f"CREATE VIEW {own}.rx_enriched AS {RX_ENRICHED_VIEW.format(database=own)}")
    for view in VIEW_BUILDERS:
        spark.table(f"{own}.{view}").createOrReplaceTempView(view)
    if sql_functions:
        register_sql_functions(spark, published)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"COMMENT ON DATABASE {database} IS '{own}'")

    counts = [spark.table(f"{own}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    return reduce(DataFrame.unionByName, counts)


DIAGNOSTICS = {
    "doctor_summary": views.doctor_summary,
    "revenue_trend": diagnostics.revenue_trend,
    "brand_growth": diagnostics.brand_growth,
    "lifecycle_mix": diagnostics.lifecycle_mix,
    "revenue_concentration": diagnostics.revenue_concentration,
    "white_space_doctors": diagnostics.white_space_doctors,
    "effort_corr_ttm": diagnostics.effort_corr_ttm,
    "call_diminishing_returns": diagnostics.call_diminishing_returns,
    "territory_coverage_flags": diagnostics.territory_coverage_flags,
    "channel_economics": diagnostics.channel_economics,
    "share_trend": diagnostics.share_trend,
}


def diagnostic_report(spark: SparkSession, data_dir: str, root: str | None = None,
                      calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Write the eleven diagnostic data sets and the headline KPI table; return the KPIs."""
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir, calendar=calendar)
    tables = {name: build(star) for name, build in DIAGNOSTICS.items()}
    tables["headline_kpis"] = diagnostics.headline_kpis(star)
    sid = write_snapshot(spark, root, "diagnostics", tables)
    return read_snapshot_table(spark, root, "diagnostics", "headline_kpis", sid)


def rep_incentives(spark: SparkSession, data_dir: str, root: str | None = None, **tiers) -> DataFrame:
    """Compute the rep incentive table and replace the published one; return it as written."""
    root = root or default_root(spark)
    star = clean.clean_star(read_star(spark, data_dir))
    sid = write_snapshot(spark, root, "incentives", {"rep_incentives": routines.rep_incentives(star, **tiers)})
    return read_snapshot_table(spark, root, "incentives", "rep_incentives", sid)


def dashboard_extracts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the monthly, product and region extracts and the KPI extract; return the KPI extract."""
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir)
    tables = {"monthly_revenue_extract": measures.monthly_revenue_extract(star),
              "product_revenue_extract": measures.product_revenue_extract(star),
              "region_revenue_extract": measures.region_revenue_extract(star),
              "kpi_extract": measures.kpi_extract(star)}
    sid = write_snapshot(spark, root, "dashboard", tables)
    return read_snapshot_table(spark, root, "dashboard", "kpi_extract", sid)


def opportunity_register(spark: SparkSession, data_dir: str, root: str | None = None,
                         fraction: float = 0.5) -> DataFrame:
    """Write the opportunity register with region, laggard and product metrics; return the register."""
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir)
    per_doctor = opportunity.doctor_white_space(star)
    tables = {"opportunity_register": opportunity.opportunity_register(star, fraction, per_doctor),
              "region_metrics": opportunity.region_metrics(star, per_doctor),
              "laggard_regions": opportunity.laggard_regions(star, per_doctor),
              "product_metrics": opportunity.product_metrics(star)}
    sid = write_snapshot(spark, root, "opportunity", tables)
    return read_snapshot_table(spark, root, "opportunity", "opportunity_register", sid)


def rejected_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the rows that cleaning drops, for each fact with the reason; return their number by fact, month and reason."""
    root = root or default_root(spark)
    raw = read_star(spark, data_dir)
    sid = write_snapshot(spark, root, "rejected", {t: arrivals.rejected_rows(getattr(raw, t), t) for t in FACT_GRAINS})
    counts = [read_snapshot_table(spark, root, "rejected", t, sid).groupBy("month_id", "reason").agg(F.count("*").alias("rows_dropped"))
              .select(F.lit(t).alias("table_name"), "month_id", "reason", "rows_dropped") for t in FACT_GRAINS]
    return reduce(DataFrame.unionByName, counts)


def report_as_known(spark: SparkSession, data_dir: str, root: str | None = None,
                    known_at: dt.datetime = dt.datetime(2024, 7, 10, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Write the cleaned facts as they were known at a moment; return each region's figures as known then beside today's."""
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir)
    then = arrivals.facts_as_known(star, known_at)
    sid = write_snapshot(spark, root, "as_known", {t: getattr(then, t) for t in FACT_GRAINS})
    known = star.with_tables(**{t: read_snapshot_table(spark, root, "as_known", t, sid) for t in FACT_GRAINS})
    return arrivals.report_as_known(known, star, known_at)


def prescriber_reach(spark: SparkSession, data_dir: str, root: str | None = None, months: int = 12) -> DataFrame:
    """Store a sketch of each zone's prescribers for every month, and answer every run of months from the sketches."""
    root = root or default_root(spark)
    star = load_clean_star(spark, data_dir)
    sid = write_snapshot(spark, root, "reach", {"monthly_reach": activity.monthly_reach(star)})
    return activity.reach_of_runs(read_snapshot_table(spark, root, "reach", "monthly_reach", sid), star.calendar, months)


def doctor_call_plan(spark: SparkSession, data_dir: str, root: str | None = None, **plan) -> DataFrame:
    """Write the monthly call plan, replacing the last one; return it as written."""
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir)
    sid = write_snapshot(spark, root, "call_plan", {"doctor_call_plan": planning.doctor_call_plan(star, **plan)})
    return read_snapshot_table(spark, root, "call_plan", "doctor_call_plan", sid)


def territory_plan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the field deployment plan, replacing the last one; return it as written."""
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir)
    sid = write_snapshot(spark, root, "territory_plan", {"territory_plan": planning.territory_plan(star)})
    return read_snapshot_table(spark, root, "territory_plan", "territory_plan", sid)


# The decision tables of a monthly plan, each with the column that classes its rows.
PLAN_TABLES = {"doctor_segments": "segment_name", "hospital_segments": "tier", "doctor_opportunity_score": "priority_tier",
               "territory_plan": "action", "doctor_call_plan": "priority_tier"}


def published_plan(spark: SparkSession, root: str | None = None) -> dict[str, DataFrame]:
    """The five decision tables of the newest complete planning run; all of them are from the same run."""
    root = root or default_root(spark)
    sid = latest_snapshot(spark, root, "plan")
    return {table: read_snapshot_table(spark, root, "plan", table, sid) for table in PLAN_TABLES}


def publish_plan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The monthly planning run: segments, hospital tiers, opportunity scores, territory and call plans, replaced together.

    Readers (``published_plan``) see the new tables once all five are written. Returns the number of rows by table and class.
    """
    root = root or default_root(spark)
    star = materialized_clean_star(spark, data_dir)
    sales = opportunity.doctor_sales(star)
    white_space = opportunity.doctor_white_space(star, sales=sales)
    scores = durable(opportunity.opportunity_score(star, white_space=white_space, sales=sales))
    tables = {"doctor_segments": segmentation.doctor_segmentation(star), "hospital_segments": planning.hospital_segments(star),
              "doctor_opportunity_score": scores, "territory_plan": planning.territory_plan(star, scores, white_space),
              "doctor_call_plan": planning.doctor_call_plan(star, scores=scores)}
    sid = write_snapshot(spark, root, "plan", tables)
    counts = [read_snapshot_table(spark, root, "plan", table, sid).groupBy(F.col(column).alias("class")).agg(F.count("*").alias("row_count"))
              .select(F.lit(table).alias("table_name"), "class", "row_count") for table, column in PLAN_TABLES.items()]
    return reduce(DataFrame.unionByName, counts)


def _clean_count_sql() -> str:
    from fieldkpi.sources.schemas import DIMENSIONS
    cleaned = {"fact_prescriptions": "c_rx", "fact_competitor_rx": "c_comp", "fact_sales_calls": "c_calls",
               "fact_marketing_spend": "c_spend"}
    rows = [f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, "
            f"(SELECT COUNT(*) FROM {cleaned.get(t, t)}) AS rows_kept" for t in DIMENSIONS + tuple(cleaned)]
    return ", cc AS (" + " UNION ALL ".join(rows) + ") SELECT *, rows_read - rows_kept AS rows_dropped FROM cc"


def _published_count_sql() -> str:
    from fieldkpi.sources.schemas import DIMENSIONS
    cleaned = {"fact_prescriptions": "c_rx", "fact_competitor_rx": "c_comp", "fact_sales_calls": "c_calls",
               "fact_marketing_spend": "c_spend"}
    rows = ["SELECT 'dim_month' AS table_name, (SELECT COUNT(*) FROM cal) AS row_count"]
    rows += [f"SELECT '{t}', (SELECT COUNT(*) FROM {cleaned.get(t, t)})" for t in DIMENSIONS + tuple(cleaned)]
    return " " + " UNION ALL ".join(rows)


# SQL twins of the jobs' returned tables, in DuckDB over the raw tables.
CLEAN_TABLES_SQL = views.view_sql(_clean_count_sql())

PUBLISH_WAREHOUSE_SQL = views.view_sql(_published_count_sql())

ASSIGN_FACT_KEYS_SQL = views.view_sql("""
, k AS (SELECT 'fact_prescriptions' AS fact, doctor_id AS grain_1, product_id AS grain_2, month_id AS grain_3 FROM c_rx
        UNION ALL SELECT 'fact_competitor_rx', doctor_id, ta_id, month_id FROM c_comp
        UNION ALL SELECT 'fact_sales_calls', rep_id, doctor_id, month_id FROM c_calls
        UNION ALL SELECT 'fact_marketing_spend', campaign_id, region_id, month_id FROM c_spend)
SELECT fact, row_number() OVER (PARTITION BY fact ORDER BY grain_1, grain_2, grain_3) AS fact_key,
       grain_1, grain_2, CAST(grain_3 AS INTEGER) AS grain_3
FROM k""")

DASHBOARD_EXTRACTS_SQL = views.view_sql("""
, m AS (SELECT month_id, SUM(revenue)::DOUBLE / 1e7 AS revenue_cr FROM c_rx GROUP BY 1),
r AS (SELECT g.region_id FROM c_rx x JOIN doctor_geo g ON g.doctor_id = x.doctor_id GROUP BY 1)
SELECT 'Annual revenue (₹ Cr)' AS metric,
       format('{:,}', CAST(round((SELECT SUM(revenue_cr) FROM (SELECT revenue_cr FROM m ORDER BY month_id DESC LIMIT 12)))
                           AS BIGINT)) AS value
UNION ALL SELECT 'Total Products', CAST((SELECT COUNT(*) FROM dim_product) AS VARCHAR)
UNION ALL SELECT 'Total Regions', CAST((SELECT COUNT(*) FROM r) AS VARCHAR)""")

OPPORTUNITY_REGISTER_SQL = views.view_sql(
    opportunity.DOCTOR_WHITE_SPACE_SQL_CTE + opportunity.PRESSURED_TTM_SQL_CTE + """
, ch AS (SELECT c.channel, SUM(s.spend)::DOUBLE AS spend, SUM(s.conversions) AS conversions
         FROM c_spend s JOIN dim_campaign c ON c.campaign_id = s.campaign_id
         WHERE s.month_id BETWEEN 202401 AND 202412 GROUP BY 1),
up AS (SELECT 0.5 * (SELECT spend FROM ch WHERE channel = 'Print & Conferences')
              * ((SELECT conversions * 5000.0 / NULLIF(spend, 0) FROM ch WHERE channel = 'Digital & CME')
                 - (SELECT conversions * 5000.0 / NULLIF(spend, 0) FROM ch WHERE channel = 'Print & Conferences'))
              AS uplift)
SELECT 'White space (under-served doctors)' AS lever, 'Revenue' AS type,
       round_even((SELECT COALESCE(SUM(white_space_value), 0) / 1e7 FROM dws), 1)::DOUBLE AS value_cr
UNION ALL SELECT 'Share recapture (pressured zones/TAs)', 'Revenue',
       round_even((SELECT mkt * (0.5 * (rest - cur)) * price / 1e7 FROM sr), 1)::DOUBLE
UNION ALL SELECT 'Marketing reallocation (Print→Digital)', 'Margin', round_even((SELECT uplift / 1e7 FROM up), 1)::DOUBLE""")

DIAGNOSTIC_REPORT_SQL = views.view_sql(f"""
, b AS (SELECT SUM(revenue) FILTER (WHERE month_id BETWEEN 202401 AND 202412)::DOUBLE AS ttm,
               SUM(revenue) FILTER (WHERE month_id BETWEEN 202301 AND 202312)::DOUBLE AS py FROM c_rx)
SELECT 'ttm_revenue_cr' AS metric, ttm / 1e7 AS value FROM b
UNION ALL SELECT 'yoy_pct', 100 * (ttm - py) / NULLIF(py, 0) FROM b
UNION ALL SELECT 'top20_share_pct',
       (SELECT MAX(cum_revenue_pct) FROM ({diagnostics.REVENUE_CONCENTRATION_SQL}) WHERE is_headline)
UNION ALL SELECT 'blended_roi', (SELECT SUM(conversions) * 5000.0 / NULLIF(SUM(spend)::DOUBLE, 0) FROM c_spend)
UNION ALL SELECT 'underserved_territories',
       (SELECT COUNT(*) FILTER (WHERE underserved)::DOUBLE FROM ({diagnostics.TERRITORY_COVERAGE_FLAGS_SQL}))""")


def _validate_sql() -> str:
    """The check report over the cleaned tables: each fact is shadowed by its cleaned version."""
    shadow = ", ".join(f"{t} AS ({body})" for t, body in clean.CLEAN_FACT_SQL.items())
    groups = (("structural", ("FK_ORPHAN_CHECK_SQL", "GRAIN_SURPLUS_CHECK_SQL", "BUSINESS_RULE_CHECK_SQL",
                              "ENTITY_COUNT_CHECK_SQL", "RX_NOT_NULL_CHECK_SQL")),
              ("plausibility", ("REVENUE_TARGET_CHECK_SQL", "SPEND_RATIO_CHECK_SQL")),
              ("planted", ("EFFORT_BIAS_CHECK_SQL", "DIMINISHING_RETURNS_CHECK_SQL", "UNDERSERVED_CHECK_SQL",
                           "BRAND_DIVERGENCE_CHECK_SQL", "CHANNEL_SKEW_CHECK_SQL", "SHARE_EROSION_CHECK_SQL")))
    parts = [f"SELECT check_name, '{cat}' AS category, passed FROM ({getattr(quality, name)})"
             for cat, names in groups for name in names]
    return (f"WITH {shadow}, chk AS ({' UNION ALL '.join(parts)}) "
            "SELECT * FROM chk "
            "UNION ALL SELECT 'summary:' || category, 'summary', bool_and(passed) FROM chk GROUP BY category "
            "UNION ALL SELECT 'gate', 'summary', COALESCE(bool_and(passed) FILTER (WHERE category = 'structural'), TRUE) "
            "FROM chk "
            "UNION ALL SELECT 'all', 'summary', COALESCE(bool_and(passed), TRUE) FROM chk")


VALIDATE_TABLES_SQL = _validate_sql()
