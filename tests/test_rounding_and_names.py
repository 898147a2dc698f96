"""Hand-computed results where rounding, missing periods or shared names used to mislead."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fieldkpi.operators import analysis, quality
from fieldkpi.operators.views import exact_round, money_round
from tests.builders import catalogue, geography, money, rx, star_of


def test_values_just_under_a_half_are_rounded_down(spark):
    rows = [(Decimal(12_499_996), Decimal(1), 1.2), (Decimal(12_500_000), Decimal(1), 1.3)]
    crore = spark.createDataFrame(rows, "v decimal(14,2), w decimal(14,2), x double")
    assert [r[0] == r[1] for r in crore.select(money_round(F.col("v"), 1e7, 1), "x").collect()] == [True, True]

    cases = [(1_234_996, 100_000, 12.3), (12_350_000, 1_000_000, 12.4), (12_349_999_999, 10**9, 12.3), (-1235, 100, -12.4),
             (1234, -100, -12.3), (0, 5, 0.0), (5, 0, None), (None, 5, None), (1, 3, 0.3)]
    ratios = spark.createDataFrame(cases, "n bigint, d bigint, x double")
    assert all(r[0] == r[1] for r in ratios.select(exact_round(F.col("n"), F.col("d"), 1), "x").collect())


def brands(hero_last, growth_last):
    """A Decline brand, a Growth brand and a steady one: revenue of the first and of the last twelve months."""
    names = {11: ("Hero", "Decline"), 12: ("Riser", "Growth"), 13: ("Steady", "Mature")}
    products = [(p, 1, n, "Mol", "Tablet", money(10), money(4), dt.date(2015, 1, 1), stage) for p, (n, stage) in names.items()]
    first = [rx(1, 202201, 10, 1000, product=11), rx(1, 202201, 10, 100, product=12), rx(1, 202201, 10, 10_000, product=13)]
    last = [rx(1, 202412, 10, revenue, product=p) for p, revenue in ((11, hero_last), (12, growth_last), (13, 10_400)) if revenue]
    return geography(1) | catalogue() | {"dim_product": products, "fact_prescriptions": first + last}


def test_brand_divergence_passes_and_fails(spark):
    gone = quality.brand_divergence_check(star_of(spark, **brands(0, 150))).first()
    assert (gone["brand_pct"], gone["growth_pct"], gone["passed"]) == (-100.0, 50.0, True)
    level = quality.brand_divergence_check(star_of(spark, **brands(950, 150))).first()
    assert (level["brand_pct"], level["passed"]) == (-5.0, False)


def test_mix_shift_without_revenue_in_a_period(spark):
    rows = geography(1) | catalogue() | {"fact_prescriptions": [rx(1, 202401, 1, 0), rx(1, 202301, 1, 50)]}
    found = analysis.mix_shift(star_of(spark, **rows)).first()
    assert (found["ttm_share_pct"], found["py_share_pct"], found["share_shift_pts"]) == (None, 100.0, None)
