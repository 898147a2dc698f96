"""The month calendar and its period bands.

Months are ``month_id`` = YYYYMM integers; arithmetic always goes through a
month index (year x 12 + month - 1), never through the YYYYMM value itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkpi.settings import DEFAULT_CALENDAR, Calendar, month_index


def build_calendar(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per month ending at ``calendar.end_month``, then any forecast months.

    Columns: month_id, month_date, year, quarter (calendar), month_num,
    month_name, fiscal_year (e.g. 'FY2024-25' for a fiscal year starting in
    April), is_forecast.
    """
    start = month_index(calendar.end_month) - calendar.history_months + 1
    n = calendar.history_months + calendar.forecast_months
    idx = F.col("id") + F.lit(start)
    year = (idx / 12).cast("int")
    month = (idx % 12 + 1).cast("int")
    fy_start = F.when(month >= calendar.fiscal_year_start, year).otherwise(year - 1)
    return (
        spark.range(0, n, 1, 1)
        .select(
            (year * 100 + month).cast("int").alias("month_id"),
            F.make_date(year, month, F.lit(1)).alias("month_date"),
            year.alias("year"),
            ((month - 1) / 3 + 1).cast("int").alias("quarter"),
            month.alias("month_num"),
            F.date_format(F.make_date(year, month, F.lit(1)), "MMMM").alias("month_name"),
            F.format_string("FY%d-%02d", fy_start, (fy_start + 1) % 100).alias("fiscal_year"),
            (F.col("id") >= calendar.history_months).alias("is_forecast"),
        )
    )


def period_flags(dim_month: DataFrame) -> DataFrame:
    """Closed months ranked newest first: 1-12 'TTM', 13-24 'PY', older NULL.

    Also flags the first and last 6 and 12 closed months, the windows the
    planted-pattern checks compare. The calendar is months long, so a
    whole-table window is fine here.
    """
    newest = Window.orderBy(F.col("month_id").desc())
    oldest = Window.orderBy(F.col("month_id").asc())
    ranked = dim_month.filter(~F.col("is_forecast")).select(
        "month_id", F.row_number().over(newest).alias("rnk"), F.row_number().over(oldest).alias("age"))
    band = F.when(F.col("rnk") <= 12, "TTM").when(F.col("rnk") <= 24, "PY")
    return ranked.select("month_id", band.alias("period_band"), "rnk",
                         (F.col("age") <= 6).alias("first6"), (F.col("rnk") <= 6).alias("last6"),
                         (F.col("age") <= 12).alias("first12"), (F.col("rnk") <= 12).alias("last12"))


def in_period(months: list[int], column: str = "month_id") -> Column:
    """Membership in a literal month list, plus the equivalent range.

    The list is exact; the range (first to last month) is what a Parquet scan can
    use to skip row groups and what partition pruning uses on month-partitioned
    facts, since long IN lists are not pushed into the Parquet reader.
    """
    col = F.col(column)
    return col.between(min(months), max(months)) & col.isin(months)
