"""What late, repeated and restated extracts do to the figures: completeness, rejected rows, and reports as once known."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.functions.stats import pct
from fieldkpi.operators import views
from fieldkpi.operators.activity import month_number
from fieldkpi.operators.views import MONEY, view_sql
from fieldkpi.settings import Calendar
from fieldkpi.sources.schemas import FACT_GRAINS, FACT_MEASURES, RAW_SCHEMAS
from fieldkpi.sources.tables import Star


def utc_date(loaded: Column) -> Column:
    """A timestamp's date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(loaded) / 86_400_000_000).cast("int"))


def month_completeness(star: Star) -> DataFrame:
    """How much of each month's revenue was known after so many calendar months, by when its rows were loaded."""
    loaded = utc_date(F.col("extracted_at"))
    lag = (F.year(loaded) * 12 + F.month(loaded) - 1 - month_number("month_id")).cast("int")
    arrived = star.fact_prescriptions.groupBy("month_id", lag.alias("lag")).agg(
        F.count("*").alias("rows_arrived"), F.sum("revenue").cast(MONEY).alias("revenue"))
    month = Window.partitionBy("month_id")
    known = F.sum("revenue").over(month.orderBy("lag")).cast(MONEY)
    return arrived.select("month_id", "lag", "rows_arrived", "revenue", known.alias("known_revenue"),
                          pct(known, F.sum("revenue").over(month)).alias("completeness_pct"))


def rejected_rows(fact: DataFrame, table: str) -> DataFrame:
    """The rows of a raw fact that cleaning drops, unaltered, each as often as it is dropped, with a ``reason``.

    ``missing`` and ``negative`` name a measure's fault. Of the others, surplus copies of equal rows
    are ``repeat``, and ``restated`` is what a grain holds besides the row that cleaning keeps.
    """
    measures, columns, grain = FACT_MEASURES[table], fact.columns, FACT_GRAINS[table]
    fault = F.when(reduce(lambda a, b: a | b, [F.col(m).isNull() for m in measures]), "missing").when(
        reduce(lambda a, b: a | b, [F.col(m) < 0 for m in measures]), "negative")
    faulty = fact.withColumn("reason", fault).where("reason IS NOT NULL")
    valid = fact.where(fault.isNull())
    order = F.struct("extracted_at", *[c for c in columns if c not in grain and c != "extracted_at"])
    # Few grains have more than one row; only theirs are looked at again.
    contested = valid.groupBy(*[F.col(c).alias(f"own_{c}") for c in grain]).agg(F.count("*").alias("loads"), F.min(order).alias("kept")).where("loads > 1")
    same_grain = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in grain])
    judged = valid.join(contested, same_grain).groupBy(*columns).agg(F.count("*").alias("copies"), F.first("kept").alias("kept"))
    surplus = F.struct(F.lit("repeat").alias("reason"), (F.col("copies") - 1).cast("int").alias("n"))
    restated = F.struct(F.lit("restated").alias("reason"), F.when(order.eqNullSafe(F.col("kept")), 0).otherwise(1).alias("n"))
    dropped = judged.select(*columns, F.explode(F.array(surplus, restated)).alias("drop")).where("drop.n > 0")
    again = dropped.select(*columns, F.col("drop.reason").alias("reason"), F.explode(F.sequence(F.lit(1), F.col("drop.n"))).alias("copy"))
    return faulty.unionByName(again.drop("copy"))


def facts_as_known(star: Star, known_at: dt.datetime) -> Star:
    """The cleaned star with the fact rows that were known at a moment.

    Cleaning keeps a grain's first load. If that had arrived, it was also the one kept then; if not, the grain was unknown.
    """
    until = F.timestamp_micros(F.lit(int(known_at.timestamp() * 1_000_000)))
    return star.with_tables(**{t: getattr(star, t).where(F.col("extracted_at") <= until) for t in FACT_GRAINS})


def regional_figures(star: Star, calendar: Calendar) -> DataFrame:
    """Five measures of every region over the calendar's last twelve months, one row for each: region_id, measure, value."""
    geo = views.doctor_geo(star).select("doctor_id", "region_id")
    parts = []
    for table, sums in {"fact_prescriptions": {"revenue": "revenue", "units": "units_prescribed"},
                        "fact_competitor_rx": {"competitor_units": "competitor_units"}, "fact_sales_calls": {"calls_made": "calls_made"},
                        "fact_marketing_spend": {"spend": "spend"}}.items():
        rows = getattr(star, table).where(F.col("month_id").between(calendar.ttm[0], calendar.ttm[-1]))
        if table != "fact_marketing_spend":
            rows = rows.groupBy("doctor_id").agg(*[F.sum(c).alias(c) for c in sums.values()]).join(geo, "doctor_id")
        by_region = rows.groupBy("region_id").agg(*[F.sum(c).cast(MONEY).alias(name) for name, c in sums.items()])
        parts += [by_region.select("region_id", F.lit(name).alias("measure"), F.col(name).alias("value")) for name in sums]
    names = F.explode(F.array(*[F.lit(x) for x in ("revenue", "units", "competitor_units", "calls_made", "spend")]))
    grid = star.dim_region.select("region_id", names.alias("measure"))
    return grid.join(reduce(DataFrame.unionByName, parts), ["region_id", "measure"], "left").select(
        "region_id", "measure", F.coalesce("value", F.lit(0)).cast(MONEY).alias("value"))


def report_as_known(known: Star, now: Star, known_at: dt.datetime) -> DataFrame:
    """Each region's figures over the twelve months before a date's month, as known then and as known now."""
    last = known_at.astimezone(dt.timezone.utc).replace(day=1) - dt.timedelta(days=1)
    window = Calendar(end_month=last.year * 100 + last.month, history_months=12)
    then = regional_figures(known, window).withColumnRenamed("value", "as_known")
    return then.join(regional_figures(now, window).withColumnRenamed("value", "now"), ["region_id", "measure"]).select(
        "region_id", "measure", "as_known", "now", (F.col("now") - F.col("as_known")).cast(MONEY).alias("change"))


MONTH_COMPLETENESS_SQL = view_sql("""
, a AS (
  SELECT month_id, CAST(year(extracted_at) * 12 + month(extracted_at) - (month_id // 100 * 12 + month_id % 100) AS INTEGER) AS lag,
         COUNT(*) AS rows_arrived, SUM(revenue)::DECIMAL(24,2) AS revenue
  FROM c_rx GROUP BY 1, 2)
SELECT *, SUM(revenue) OVER (PARTITION BY month_id ORDER BY lag)::DECIMAL(24,2) AS known_revenue,
       100 * SUM(revenue) OVER (PARTITION BY month_id ORDER BY lag)::DOUBLE / NULLIF(SUM(revenue) OVER (PARTITION BY month_id)::DOUBLE, 0) AS completeness_pct
FROM a""")


def _rejected_sql() -> str:
    parts = []
    for table, measures in FACT_MEASURES.items():
        missing, negative = (" OR ".join(f"{m} {test}" for m in measures) for test in ("IS NULL", "< 0"))
        names = [f.name for f in RAW_SCHEMAS[table].fields]
        rest = ", ".join(c for c in names if c not in FACT_GRAINS[table] and c != "extracted_at")
        parts.append(f"""
SELECT '{table}' AS table_name, month_id, reason, COUNT(*) AS rows_dropped FROM (
  SELECT month_id, CASE WHEN {missing} THEN 'missing' ELSE 'negative' END AS reason FROM {table} WHERE {missing} OR {negative}
  UNION ALL
  SELECT month_id, CASE WHEN copy > 1 THEN 'repeat' ELSE 'restated' END FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(FACT_GRAINS[table])}, copy > 1 ORDER BY extracted_at, {rest}) AS place
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(names)}) AS copy FROM {table} WHERE NOT ({missing} OR {negative})))
  WHERE copy > 1 OR place > 1) GROUP BY ALL""")
    return " UNION ALL ".join(parts)


REJECTED_ROWS_SQL = _rejected_sql()

REPORT_AS_KNOWN_SQL = view_sql("""
, f AS (
  SELECT g.region_id, 'revenue' AS measure, x.revenue::DECIMAL(24,2) AS v, x.month_id, x.extracted_at FROM c_rx x JOIN doctor_geo g USING (doctor_id)
  UNION ALL SELECT g.region_id, 'units', x.units_prescribed, x.month_id, x.extracted_at FROM c_rx x JOIN doctor_geo g USING (doctor_id)
  UNION ALL SELECT g.region_id, 'competitor_units', x.competitor_units, x.month_id, x.extracted_at FROM c_comp x JOIN doctor_geo g USING (doctor_id)
  UNION ALL SELECT g.region_id, 'calls_made', x.calls_made, x.month_id, x.extracted_at FROM c_calls x JOIN doctor_geo g USING (doctor_id)
  UNION ALL SELECT region_id, 'spend', spend, month_id, extracted_at FROM c_spend),
s AS (SELECT region_id, measure, SUM(v) FILTER (WHERE extracted_at <= TIMESTAMPTZ '2024-07-10 00:00:00+00') AS known, SUM(v) AS now
      FROM f WHERE month_id BETWEEN 202307 AND 202406 GROUP BY 1, 2)
SELECT r.region_id, m.measure, COALESCE(known, 0)::DECIMAL(24,2) AS as_known, COALESCE(now, 0)::DECIMAL(24,2) AS now,
       (COALESCE(now, 0) - COALESCE(known, 0))::DECIMAL(24,2) AS change
FROM dim_region r CROSS JOIN (SELECT unnest(['revenue', 'units', 'competitor_units', 'calls_made', 'spend']) AS measure) m
LEFT JOIN s ON s.region_id = r.region_id AND s.measure = m.measure""")
