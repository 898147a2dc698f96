"""What a region's revenue change on the year is made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import in_period
from fieldkpi.functions.stats import ratio
from fieldkpi.operators import views
from fieldkpi.operators.views import MONEY, view_sql
from fieldkpi.sources.tables import Star


def growth_drivers(star: Star) -> DataFrame:
    """Each region's revenue change split into reach, depth, price and mix, and the same for all regions together (NULL).

    Reach is more or fewer prescribers at last year's revenue each, depth more or fewer units per prescriber, and price the change
    per unit of products sold in both years. Mix is the rest: other products, new ones and dropped ones.
    """
    now, before = (F.col("month_id").isin(months) for months in (star.calendar.ttm, star.calendar.py))

    def year(column: str, when: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).alias(name)

    sums = ("r1", "r0", "u1", "u0")
    geo = views.doctor_geo(star).select("doctor_id", "region_id")
    sold = (star.fact_prescriptions.where(in_period(star.calendar.ttm + star.calendar.py)).join(star.dim_product.select("product_id"), "product_id")
            .groupBy("doctor_id", "product_id").agg(year("revenue", now, "r1"), year("revenue", before, "r0"),
                                                    year("units_prescribed", now, "u1"), year("units_prescribed", before, "u0"))
            .join(geo, "doctor_id"))
    doctors = (sold.groupBy("region_id", "doctor_id").agg(F.max(F.col("u1") > 0).alias("now"), F.max(F.col("u0") > 0).alias("before"))
               .groupBy("region_id").agg(F.count_if("now").alias("n1"), F.count_if("before").alias("n0")))
    cells = sold.groupBy("region_id", "product_id").agg(*[F.sum(c).alias(c) for c in sums])
    everywhere = F.lit(None).cast("bigint").alias("region_id")
    cells = cells.unionByName(cells.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in sums]).select(everywhere, "product_id", *sums))
    # A doctor belongs to one region, so the regions' doctors add up.
    doctors = doctors.unionByName(doctors.agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0")).select(everywhere, "n1", "n0"))
    price = F.when((F.col("u1") > 0) & (F.col("u0") > 0), F.col("r1").cast("double") - F.col("u1") * ratio("r0", "u0"))
    whole = cells.groupBy(F.col("region_id").alias("region")).agg(*[F.sum(c).alias(c) for c in sums], F.coalesce(F.sum(price), F.lit(0.0)).alias("price"))
    joined = whole.join(doctors, F.col("region").eqNullSafe(F.col("region_id")))
    change, sold_before = F.col("r1") - F.col("r0"), F.col("u0") > 0
    reach = (F.col("n1") - F.col("n0")) * ratio("r0", "n0")
    depth = (F.col("u1") - F.col("u0") * ratio("n1", "n0")) * ratio("r0", "u0")
    effects = {"reach": reach, "depth": depth, "price": F.col("price"), "mix": change.cast("double") - reach - depth - F.col("price")}
    return joined.select("region_id", change.cast(MONEY).alias("revenue_change"),
                         *[F.when(sold_before, F.round(value, 2)).alias(f"{name}_effect") for name, value in effects.items()])


GROWTH_DRIVERS_SQL = view_sql("""
, x AS (SELECT region_id, product_id, doctor_id, month_id >= 202401 AS y1, units_prescribed AS u, revenue::DOUBLE AS r FROM rx_enriched WHERE month_id >= 202301),
both_levels AS (SELECT * FROM x UNION ALL SELECT NULL, * EXCLUDE (region_id) FROM x),
p AS (SELECT region_id, product_id, COALESCE(SUM(r) FILTER (WHERE y1), 0) AS r1, COALESCE(SUM(r) FILTER (WHERE NOT y1), 0) AS r0,
             COALESCE(SUM(u) FILTER (WHERE y1), 0) AS u1, COALESCE(SUM(u) FILTER (WHERE NOT y1), 0) AS u0 FROM both_levels GROUP BY 1, 2),
t AS (SELECT region_id, SUM(r1) AS r1, SUM(r0) AS r0, SUM(u1) AS u1, SUM(u0) AS u0,
             COALESCE(SUM(r1 - u1 * r0 / NULLIF(u0, 0)) FILTER (WHERE u1 > 0 AND u0 > 0), 0) AS price FROM p GROUP BY 1),
n AS (SELECT region_id, COUNT(DISTINCT doctor_id) FILTER (WHERE y1 AND u > 0) AS n1, COUNT(DISTINCT doctor_id) FILTER (WHERE NOT y1 AND u > 0) AS n0
      FROM both_levels GROUP BY 1),
e AS (SELECT t.*, (n1 - n0) * r0 / NULLIF(n0, 0) AS reach, (u1 - u0 * n1 / NULLIF(n0, 0)) * r0 / NULLIF(u0, 0) AS depth
      FROM t JOIN n ON n.region_id IS NOT DISTINCT FROM t.region_id)
SELECT region_id, (r1 - r0)::DECIMAL(24,2) AS revenue_change, round(reach, 2) AS reach_effect, round(depth, 2) AS depth_effect,
       CASE WHEN u0 > 0 THEN round(price, 2) END AS price_effect, round(r1 - r0 - reach - depth - price, 2) AS mix_effect
FROM e""")
