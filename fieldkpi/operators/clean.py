"""Cleaning of the raw monthly extracts.

Dimensions are kept whole; only the doctor's hospital key, extracted as text,
is parsed to an integer. Facts lose rows with a missing or negative measure,
then keep one row per grain: the first load (earliest ``extracted_at``), so a
later restatement never replaces what was first reported, and exact repeats
count once. Orphan keys and business-rule breaks are kept for the checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkpi.sources.schemas import FACT_GRAINS, FACT_MEASURES, RAW_SCHEMAS, TABLES
from fieldkpi.sources.tables import Star

# Hospital key text as extracted: digits, optionally with a trailing ".0".
HOSPITAL_KEY_PATTERN = r"^([0-9]+)(\.0)?$"


def parse_hospital_id(text: Column) -> Column:
    """'4000123', ' 4000123.0 ' -> 4000123; empty, blank, other text or NULL -> NULL."""
    trimmed = F.trim(text)
    digits = F.regexp_extract(trimmed, HOSPITAL_KEY_PATTERN, 1)
    return F.when(trimmed.rlike(HOSPITAL_KEY_PATTERN), digits.try_cast("bigint"))


def enforce_types(df: DataFrame, schema) -> DataFrame:
    """Coerce text columns of an extract (such as a header CSV read as strings) to ``schema``.

    Integers go through decimal first, so '1403.0' becomes 1403 instead of
    failing; booleans accept true/false, t/f, yes/no and 1/0 and keep a missing
    flag missing; anything unparseable becomes NULL for the checks to count.
    Columns already of the target type pass through unchanged.
    """
    from pyspark.sql.types import BooleanType, IntegralType, StringType

    current = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.name not in current:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if current[field.name] != "string" or isinstance(field.dataType, StringType):
            cols.append(c.cast(field.dataType).alias(field.name))
            continue
        text = F.trim(c)
        if isinstance(field.dataType, IntegralType):
            value = text.try_cast("decimal(38,6)")
            typed = F.when(value == F.floor(value), value.try_cast(field.dataType))
        elif isinstance(field.dataType, BooleanType):
            low = F.lower(text)
            typed = (F.when(low.isin("true", "t", "yes", "y", "1"), F.lit(True))
                     .when(low.isin("false", "f", "no", "n", "0"), F.lit(False)))
        else:
            typed = text.try_cast(field.dataType)
        cols.append(F.when(text != "", typed).alias(field.name))
    return df.select(*cols)


def clean_doctors(dim_doctor: DataFrame) -> DataFrame:
    """The doctor dimension with ``hospital_id`` as bigint; every other column untouched."""
    cols = [parse_hospital_id(F.col("hospital_id")).alias("hospital_id") if c == "hospital_id" else F.col(c)
            for c in dim_doctor.columns]
    return dim_doctor.select(*cols)


def drop_impossible(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Keep rows whose listed measures are all present and non-negative."""
    cond = reduce(lambda a, b: a & b, [F.col(m).isNotNull() & (F.col(m) >= 0) for m in measures])
    return df.filter(cond)


def first_load_per_grain(df: DataFrame, grain: tuple[str, ...]) -> DataFrame:
    """One row per grain: earliest ``extracted_at``, ties to the smallest remaining columns.

    Written as a grouped ``min`` of a struct rather than a window so that the
    reduction is partial: each map task ships one row per grain it saw, and a
    grain repeated many times never gathers in one sort buffer.
    """
    rest = [c for c in df.columns if c not in grain and c != "extracted_at"]
    best = F.min(F.struct(F.col("extracted_at"), *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*grain).agg(best)
    return out.select(*[F.col(f"_best.{c}").alias(c) if c not in grain else F.col(c) for c in df.columns])


def clean_fact(df: DataFrame, table: str) -> DataFrame:
    """Drop impossible rows of a fact, then keep its first load per grain."""
    return first_load_per_grain(drop_impossible(df, FACT_MEASURES[table]), FACT_GRAINS[table])


def clean_prescriptions(fact_prescriptions: DataFrame) -> DataFrame:
    return clean_fact(fact_prescriptions, "fact_prescriptions")


def clean_star(raw: Star) -> Star:
    """The cleaned star: typed doctors and de-duplicated facts; other dimensions as they are."""
    facts = {name: clean_fact(getattr(raw, name), name) for name in FACT_GRAINS}
    return raw.with_tables(dim_doctor=clean_doctors(raw.dim_doctor), **facts)


def clean_counts(raw: Star, clean: Star) -> DataFrame:
    """Rows read, kept and dropped per table, one row per table."""
    parts = []
    for name in TABLES:
        for kind, star in (("read", raw), ("kept", clean)):
            parts.append(getattr(star, name).agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "read", F.col("n"))).alias("rows_read"),
        F.sum(F.when(F.col("kind") == "kept", F.col("n"))).alias("rows_kept"),
    )
    return counts.withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))


def declared_columns(star: Star) -> dict[str, DataFrame]:
    """Each table projected to its declared columns, in declared order."""
    out = {}
    for name, df in star.tables().items():
        out[name] = df.select(*[f.name for f in RAW_SCHEMAS[name].fields])
    return out


# The cleaning of each fact as a DuckDB query over the raw table of the same name.
CLEAN_FACT_SQL = {
    "fact_prescriptions": """
  SELECT doctor_id, product_id, month_id, units_prescribed, revenue, new_patient_count, extracted_at
  FROM fact_prescriptions
  WHERE units_prescribed >= 0 AND revenue >= 0 AND new_patient_count >= 0
  QUALIFY row_number() OVER (PARTITION BY doctor_id, product_id, month_id
                             ORDER BY extracted_at, units_prescribed, revenue, new_patient_count) = 1""",
    "fact_competitor_rx": """
  SELECT doctor_id, ta_id, month_id, competitor_units, extracted_at
  FROM fact_competitor_rx
  WHERE competitor_units >= 0
  QUALIFY row_number() OVER (PARTITION BY doctor_id, ta_id, month_id ORDER BY extracted_at, competitor_units) = 1""",
    "fact_sales_calls": """
  SELECT rep_id, doctor_id, month_id, calls_planned, calls_made, samples_dropped, extracted_at
  FROM fact_sales_calls
  WHERE calls_planned >= 0 AND calls_made >= 0 AND samples_dropped >= 0
  QUALIFY row_number() OVER (PARTITION BY rep_id, doctor_id, month_id
                             ORDER BY extracted_at, calls_planned, calls_made, samples_dropped) = 1""",
    "fact_marketing_spend": """
  SELECT campaign_id, product_id, region_id, month_id, spend, leads, conversions, extracted_at
  FROM fact_marketing_spend
  WHERE spend >= 0 AND leads >= 0 AND conversions >= 0
  QUALIFY row_number() OVER (PARTITION BY campaign_id, region_id, month_id
                             ORDER BY extracted_at, product_id, spend, leads, conversions) = 1""",
}

# The cleaned tables and the calendar as DuckDB common table expressions over
# the raw tables; the body of a WITH clause that the SQL twins of the queries
# build on. The calendar spans month indexes 24264..24299, that is 202201..202412.
CLEANED_STAR_SQL = r"""
c_doctor AS (
  SELECT doctor_id,
         CASE WHEN regexp_full_match(trim(hospital_id), '[0-9]+(\.0)?')
              THEN CAST(regexp_extract(trim(hospital_id), '^([0-9]+)', 1) AS BIGINT) END AS hospital_id,
         territory_id, doctor_name, specialty, years_in_practice, patient_panel_size, kol_flag
  FROM dim_doctor),
""" + ",\n".join(f"{alias} AS ({CLEAN_FACT_SQL[table]})" for alias, table in (
    ("c_rx", "fact_prescriptions"), ("c_comp", "fact_competitor_rx"), ("c_calls", "fact_sales_calls"),
    ("c_spend", "fact_marketing_spend"))) + r""",
cal AS (
  SELECT CAST(y * 100 + m AS INTEGER) AS month_id, make_date(y, m, 1) AS month_date,
         CAST(y AS INTEGER) AS year, CAST((m - 1) // 3 + 1 AS INTEGER) AS quarter,
         CAST(m AS INTEGER) AS month_num, strftime(make_date(y, m, 1), '%B') AS month_name,
         'FY' || CAST(CASE WHEN m >= 4 THEN y ELSE y - 1 END AS VARCHAR) || '-' ||
           lpad(CAST((CASE WHEN m >= 4 THEN y ELSE y - 1 END + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year,
         FALSE AS is_forecast
  FROM (SELECT CAST(i // 12 AS BIGINT) AS y, CAST(i % 12 + 1 AS BIGINT) AS m FROM range(24264, 24300) t(i))),
ttm AS (SELECT month_id FROM cal WHERE month_id BETWEEN 202401 AND 202412),
py AS (SELECT month_id FROM cal WHERE month_id BETWEEN 202301 AND 202312)
"""

CLEAN_PRESCRIPTIONS_SQL = "WITH " + CLEANED_STAR_SQL + " SELECT * FROM c_rx"

CLEAN_DOCTORS_SQL = "WITH " + CLEANED_STAR_SQL + " SELECT * FROM c_doctor"
