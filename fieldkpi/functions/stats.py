"""Null-safe statistics and scaling used across the diagnostics.

Spark runs in ANSI mode, where a division by zero raises. Every ratio here
returns NULL on a zero or missing denominator instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 x num / den, NULL on a zero denominator."""
    return F.try_divide(F.lit(100.0) * col_of(num).cast("double"), col_of(den).cast("double"))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; NULL for a constant column or under two rows."""
    xs, ys = col_of(x).cast("double"), col_of(y).cast("double")
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def minmax_scale(df: DataFrame, column: str, name: str, *, by: Sequence[str] = (),
                 eps: float = 1e-12) -> DataFrame:
    """Scale ``column`` to [0, 1] over all rows (or within ``by``); 0.5 when the range < eps.

    Global bounds are a scalar subquery; per-group bounds a grouped aggregate
    joined back on the group keys.
    """
    x = F.col(column).cast("double")
    if not by:
        # One struct-valued subquery carries both bounds, so the input is aggregated once.
        bounds = df.agg(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi")).alias("b")).select("b").scalar()
        lo, hi = bounds.getField("lo"), bounds.getField("hi")
        return df.withColumn(name, _scaled(x, lo, hi, eps))
    bounds = df.groupBy(*by).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    out = df.join(bounds, list(by), "left")
    return out.withColumn(name, _scaled(x, F.col("_lo"), F.col("_hi"), eps)).drop("_lo", "_hi")


def scaled(x: Column, lo: Column, hi: Column, eps: float = 1e-12) -> Column:
    """(x - lo) / (hi - lo), or 0.5 when the range is below eps."""
    return _scaled(x, lo, hi, eps)


def _scaled(x: Column, lo: Column, hi: Column, eps: float) -> Column:
    return F.when(hi - lo < eps, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def zscore(df: DataFrame, column: str, name: str, *, by: Sequence[str] = (), ddof: int = 1,
           eps: float = 1e-9) -> DataFrame:
    """(x - mean) / standard deviation within ``by``; 0 for a deviation below eps or one row.

    ``ddof`` = 1 uses the sample deviation, 0 the population one.
    """
    x = F.col(column).cast("double")
    sd = F.stddev_samp(x) if ddof == 1 else F.stddev_pop(x)
    stats = df.groupBy(*by).agg(F.avg(x).alias("_mu"), sd.alias("_sd")) if by else \
        df.agg(F.avg(x).alias("_mu"), sd.alias("_sd"))
    if by:
        out = df.join(stats, list(by), "left")
    else:
        out = df.withColumns({"_mu": stats.select("_mu").scalar(), "_sd": stats.select("_sd").scalar()})
    z = F.when(F.col("_sd").isNull() | (F.col("_sd") < eps), F.lit(0.0)).otherwise((x - F.col("_mu")) / F.col("_sd"))
    return out.withColumn(name, z).drop("_mu", "_sd")
