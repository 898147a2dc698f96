"""Revenue forecast by Holt's linear exponential smoothing, one model per series.

Monthly revenue is summed per series key and month (zero-filled over the
calendar), so each series is at most one row per history month. Series are
fitted in parallel with ``applyInPandas``: the portfolio as one series, or one
per product or region when ``by`` names a key. Smoothing weights are chosen per
series by a small grid search on one-step-ahead squared error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import in_period
from fieldkpi.operators import views
from fieldkpi.settings import month_id_of, month_index
from fieldkpi.sources.tables import Star

GRID = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)


def _forecaster(keys: list[str], future_months: list[int], grid: tuple[float, ...] = GRID):
    """The per-series function run by ``applyInPandas``.

    Everything it needs is defined inside, so executors unpickle it without
    importing this package.
    """
    def holt_fit(y):
        best = None
        for a in grid:
            for b in grid:
                level, trend, sse = y[0], (y[1] - y[0]) if len(y) > 1 else 0.0, 0.0
                for t in range(1, len(y)):
                    pred = level + trend
                    sse += (y[t] - pred) ** 2
                    new_level = a * y[t] + (1 - a) * pred
                    trend = b * (new_level - level) + (1 - b) * trend
                    level = new_level
                if best is None or sse < best[4]:
                    best = (a, b, level, trend, sse)
        return best

    def run(pdf):
        pdf = pdf.sort_values("month_id")
        a, b, level, trend, _ = holt_fit(pdf["revenue"].astype(float).to_numpy())
        out = pdf.iloc[:0][keys].reindex(range(len(future_months)))
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["month_id"] = future_months
        out["forecast_revenue"] = [level + (h + 1) * trend for h in range(len(future_months))]
        out["alpha"], out["beta"] = a, b
        return out[keys + ["month_id", "forecast_revenue", "alpha", "beta"]]
    return run


def revenue_forecast(star: Star, horizon: int = 12, by: Sequence[str] = ()) -> DataFrame:
    """Next ``horizon`` months of revenue per series (the portfolio when ``by`` is empty)."""
    months = views.calendar(star).filter(~F.col("is_forecast")).select("month_id")
    rx = star.fact_prescriptions.filter(in_period(star.calendar.months()))
    keys = list(by) or ["series"]
    if by:
        per = rx.groupBy(*by, "month_id").agg(F.sum("revenue").cast("double").alias("revenue"))
        calendar = F.array(*[F.lit(m) for m in star.calendar.months()])
        grid = per.select(*by).distinct().select(*by, F.explode(calendar).alias("month_id"))
        hist = grid.join(per, [*by, "month_id"], "left")
    else:
        per = rx.groupBy("month_id").agg(F.sum("revenue").cast("double").alias("revenue"))
        hist = months.join(per, "month_id", "left").withColumn("series", F.lit("portfolio"))
    hist = hist.withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0.0)))
    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in hist.schema.fields if f.name in keys)
    schema = f"{key_types}, month_id int, forecast_revenue double, alpha double, beta double"
    start = month_index(star.calendar.end_month)
    future = [month_id_of(start + h) for h in range(1, horizon + 1)]
    return hist.groupBy(*keys).applyInPandas(_forecaster(keys, future), schema)
