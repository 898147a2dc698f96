"""Queries without an exact SQL twin: the constraint audit, the forecast and the segments."""

import datetime as dt

from fieldkpi.operators import forecasting, quality
from tests.builders import catalogue, geography, money, rx, star_of


def test_contract_check_counts_each_kind_of_break(spark):
    rows = {**geography(2), **catalogue()}
    rows["dim_product"] = [(11, 1, "Brand A", "Mol", "Tablet", money(10), money(12), dt.date(2015, 1, 1), "Mature"),
                           (12, 1, "Brand A", "Mol", "Tablet", money(10), money(4), dt.date(2015, 1, 1), "Unknown")]
    rows["dim_territory"][0] = (10, 1, 500, "T1", "City", "Village")
    rows["fact_prescriptions"] = [rx(1, 202401, 1, 10), rx(1, 202401, 2, 20), rx(3, 202401, 1, 10)]
    out = {r.check_name: r.violations for r in quality.contract_check(star_of(spark, clean=False, **rows)).collect()}
    assert out["dim_product unit_price > cost_per_unit"] == 1
    assert out["dim_product.lifecycle_stage in enumeration"] == 1
    assert out["dim_territory.urbanicity_tier in enumeration"] == 1
    assert out["dim_product unique (brand_name)"] == 1
    assert out["fact_prescriptions unique (doctor_id, product_id, month_id)"] == 1
    assert out["FK fact_prescriptions.doctor_id -> dim_doctor.doctor_id"] == 1
    assert out["dim_doctor.doctor_id NOT NULL"] == 0
    # The hospital key is optional, so it carries no NOT NULL rule.
    assert "dim_doctor.hospital_id NOT NULL" not in out


def test_forecast_continues_a_linear_series_exactly(spark):
    rows = {**geography(1), **catalogue()}
    months = [202201 + (i // 12) * 100 + i % 12 for i in range(36)]
    rows["fact_prescriptions"] = [rx(1, m, 1, 1000 + 10 * i) for i, m in enumerate(months)]
    out = forecasting.revenue_forecast(star_of(spark, **rows)).orderBy("month_id").collect()
    assert [r.month_id for r in out][:2] == [202501, 202502] and len(out) == 12
    for h, r in enumerate(out, start=1):
        assert abs(r.forecast_revenue - (1000 + 10 * (35 + h))) < 1e-6
