"""Hand-computed edge cases: ties, zero denominators, restatements, tiers and calendar labels."""

import datetime as dt

from pyspark.sql import functions as F

from fieldkpi.functions.calendar import build_calendar
from fieldkpi.functions.stats import minmax_scale, zscore
from fieldkpi.operators import analysis, clean, diagnostics, opportunity, quality, routines, views
from fieldkpi.settings import Calendar
from tests.builders import T0, catalogue, geography, money, rx, star_of


def _tie_star(spark):
    rows = {**geography(4), **catalogue()}
    rows["fact_prescriptions"] = [rx(1, 202406, 5, 50), rx(2, 202406, 2, 20), rx(3, 202406, 2, 20),
                                  rx(4, 202406, 1, 10)]
    return star_of(spark, **rows)


def test_ranks_and_cumulative_shares_with_ties(spark):
    out = analysis.top_prescribers(_tie_star(spark)).orderBy("doctor_id").collect()
    assert [r.rnk for r in out] == [1, 2, 2, 4]
    assert [r.cumulative_pct for r in out] == [50.0, 90.0, 90.0, 100.0]
    assert [r.decile for r in out] == [1, 2, 3, 4]


def test_concentration_counts_ties_one_at_a_time(spark):
    out = diagnostics.revenue_concentration(_tie_star(spark)).orderBy("position").collect()
    assert [round(r.cum_revenue_pct, 6) for r in out] == [50.0, 70.0, 90.0, 100.0]
    assert [r.is_headline for r in out] == [True, False, False, False]


def test_top_doctors_keeps_ties_at_the_cut(spark):
    out = routines.top_doctors(_tie_star(spark), limit=2).collect()
    assert sorted(r.doctor_id for r in out) == [1, 2, 3]


def test_effort_is_summed_per_fact_before_combining(spark):
    rows = {**geography(2), **catalogue()}
    rows["fact_sales_calls"] = [(500, 1, 202401, 2, 1, 0, T0), (500, 1, 202402, 2, 2, 0, T0),
                                (500, 2, 202401, 2, 0, 0, T0)]
    rows["fact_prescriptions"] = [rx(1, 202401, 10, 100), rx(1, 202402, 10, 100), rx(1, 202403, 10, 100)]
    eff = analysis.effort_by_doctor(star_of(spark, **rows)).filter("doctor_id = 1").first()
    assert (eff.calls, eff.units) == (3, 30)


def test_rx_per_call_is_null_without_calls_or_without_rx(spark):
    rows = {**geography(2), **catalogue()}
    rows["fact_sales_calls"] = [(500, 1, 202401, 3, 3, 0, T0)]
    rows["fact_prescriptions"] = [rx(2, 202401, 10, 100)]
    out = {r.doctor_id: r.rx_per_call for r in views.doctor_kpi(star_of(spark, **rows)).collect()}
    assert out == {1: None, 2: None}


def test_incentive_tiers_are_exclusive(spark):
    rows = {"dim_doctor": [], "dim_sales_rep": [], "fact_prescriptions": []}
    for i, amount in enumerate([200000, 200001, 500000, 500001]):
        rep, terr, doc = 900 + i, 90 + i, 9000 + i
        rows["dim_sales_rep"].append((rep, 1, 1, terr, "Rep", 1, dt.date(2020, 1, 1), 10, "Active"))
        rows["dim_doctor"].append((doc, None, terr, "Dr", "Physician", 1, 10, False))
        rows["fact_prescriptions"].append(rx(doc, 202401, 1, amount))
    out = {r.total_revenue: r.incentive_bonus for r in routines.rep_incentives(star_of(spark, **rows)).collect()}
    assert out == {money(200000): money(0), money(200001): money("4000.02"), money(500000): money(10000),
                   money(500001): money("25000.05")}


def test_fiscal_year_and_quarter_labels(spark):
    cal = build_calendar(spark, Calendar(end_month=202604, history_months=2))
    got = [(r.month_id, r.fiscal_year, r.quarter) for r in cal.orderBy("month_id").collect()]
    assert got == [(202603, "FY2025-26", 1), (202604, "FY2026-27", 2)]


def test_restated_grain_keeps_the_first_valid_load(spark):
    later = T0 + dt.timedelta(days=30)
    raw = spark.createDataFrame([rx(1, 202401, -1, -10, at=T0), rx(1, 202401, 4, 40, at=later),
                                 rx(1, 202401, 9, 90, at=later + dt.timedelta(days=1)),
                                 rx(1, 202402, 3, 30), rx(1, 202402, 3, 30)],
                                "doctor_id bigint, product_id bigint, month_id int, units_prescribed int, "
                                "revenue decimal(14,2), new_patient_count int, extracted_at timestamp")
    out = {r.month_id: r.units_prescribed for r in clean.clean_prescriptions(raw).collect()}
    assert out == {202401: 4, 202402: 3}


def test_hospital_key_text_is_parsed(spark):
    docs = spark.createDataFrame([(1, "1403.0"), (2, ""), (3, " 77 "), (4, None), (5, "12a")],
                                 "doctor_id bigint, hospital_id string")
    out = {r.doctor_id: r.hospital_id for r in clean.clean_doctors(docs).collect()}
    assert out == {1: 1403, 2: None, 3: 77, 4: None, 5: None}


def test_orphans_and_rule_breaks_are_found(spark):
    rows = {**geography(1), **catalogue()}
    rows["dim_campaign"] = [(7, 11, "C", "Digital & CME", "Obj", 202401, 202412)]
    rows["fact_marketing_spend"] = [(7, 11, 1, 202401, money(100), 5, 9, T0)]
    rows["fact_prescriptions"] = [rx(1, 202401, 1, 10), rx(99, 202401, 1, 10)]
    star = star_of(spark, clean=False, **rows)
    fk = {r.check_name: r.orphans for r in quality.fk_orphan_check(star).collect()}
    assert fk["FK fact_prescriptions.doctor_id -> dim_doctor.doctor_id"] == 1
    assert fk["Referential integrity (all FKs)"] == 1
    rules = {r.check_name: r.violations for r in quality.business_rule_check(star).collect()}
    assert rules["conversions <= leads"] == 1


def test_constant_columns_give_null_correlation_and_neutral_scaling(spark):
    rows = {**geography(3), **catalogue()}
    rows["fact_sales_calls"] = [(500, d, 202401, 2, 2, 0, T0) for d in (1, 2, 3)]
    out = analysis.effort_correlation(star_of(spark, **rows)).first()
    assert out.corr_calls_vs_current_rx is None and out.corr_calls_vs_potential is None
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "k int, x double")
    assert {r.s for r in minmax_scale(df, "x", "s").collect()} == {0.5}
    assert {r.z for r in zscore(df, "x", "z").collect()} == {0.0}


def test_zero_spend_gives_null_roi(spark):
    rows = {**geography(1), **catalogue()}
    rows["dim_campaign"] = [(7, 11, "C", "Digital & CME", "Obj", 202401, 202412)]
    rows["fact_marketing_spend"] = [(7, 11, 1, 202401, money(0), 5, 1, T0)]
    out = views.marketing_roi(star_of(spark, **rows)).first()
    assert out.roi is None


def test_share_recapture_closes_half_the_gap(spark):
    # Pressured cell: our 30 units, 300 rupees, competitor 70; rest of the market: 50 against 50.
    rows = geography(2)
    rows["dim_region"] = [(1, 1, "Northern Plains", "R", "S", 1)]
    rows["dim_therapeutic_area"] = [(1, "Cardiometabolic", "Flat"), (2, "Oncology", "Flat")]
    rows["dim_product"] = [(11, 1, "A", "M", "Tablet", money(10), money(4), dt.date(2015, 1, 1), "Mature"),
                           (12, 2, "B", "M", "Tablet", money(10), money(4), dt.date(2015, 1, 1), "Mature")]
    rows["fact_prescriptions"] = [rx(1, 202405, 30, 300, product=11), rx(2, 202405, 50, 500, product=12)]
    rows["fact_competitor_rx"] = [(1, 1, 202405, 70, T0), (2, 2, 202405, 50, T0)]
    out = opportunity.share_recapture(star_of(spark, **rows)).first()
    assert abs(out.target_share_pct - 40.0) < 1e-9
    assert abs(out.value - 100.0) < 1e-9


def test_hospital_without_doctors_stays_at_zero_in_top_hospitals(spark):
    rows = {**geography(1), **catalogue()}
    rows["dim_hospital"] = [(40, 10, "H1", "Clinic", 5, 100, 2000), (41, 10, "H2", "Clinic", None, 100, 2000)]
    rows["dim_doctor"] = [(1, "40", 10, "Dr 1", "Physician", 10, 100, False)]
    rows["fact_prescriptions"] = [rx(1, 202406, 5, 50)]
    star = star_of(spark, **rows)
    top = {r.hospital_id: (r.affiliated_doctors, r.ttm_revenue) for r in routines.top_hospitals(star).collect()}
    assert top[41] == (0, money(0))
    ranked = {r.hospital_id for r in analysis.hospital_ranking(star).collect()}
    assert ranked == {40}


def test_territory_without_doctors_has_null_coverage(spark):
    rows = {**geography(1), **catalogue()}
    rows["dim_territory"].append((11, 1, None, "T2", "City", "Metro"))
    out = {r.territory_id: r.coverage_pct for r in views.territory_kpi(star_of(spark, **rows)).collect()}
    assert out[11] is None


def test_moving_averages_partial_and_full_window(spark):
    rows = {**geography(1), **catalogue()}
    rows["fact_prescriptions"] = [rx(1, 202201, 1, 3e7), rx(1, 202202, 1, 6e7), rx(1, 202203, 1, 9e7)]
    star = star_of(spark, **rows)
    mom = {r.month_id: r.rev_cr_ma3 for r in analysis.portfolio_momentum(star).collect()}
    assert [mom[202201], mom[202202], mom[202203]] == [3.0, 4.5, 6.0]
    trend = {r.month_id: r.ma3 for r in diagnostics.revenue_trend(star).collect()}
    assert [trend[202201], trend[202202], trend[202203]] == [None, None, 6.0]


def test_product_without_prior_year_has_null_growth(spark):
    rows = {**geography(1), **catalogue()}
    rows["fact_prescriptions"] = [rx(1, 202406, 5, 50)]
    star = star_of(spark, **rows)
    assert views.product_performance(star).first().yoy_growth_pct is None
    assert opportunity.product_metrics(star).count() == 0


def test_zone_rollup_counts_each_doctor_once_in_total(spark):
    out = {r.zone: r.active_doctors for r in analysis.zone_rollup(_tie_star(spark)).collect()}
    assert out == {"Northern Plains": 4, "ALL ZONES": 4}


def test_region_leader_ties_go_to_lowest_doctor(spark):
    rows = {**geography(3), **catalogue()}
    rows["fact_prescriptions"] = [rx(2, 202406, 5, 50), rx(3, 202406, 5, 50)]
    lead = analysis.region_leaders(star_of(spark, **rows)).first()
    assert lead.doctor_id == 2


def test_assigned_fact_keys_are_dense_in_grain_order(spark):
    from fieldkpi.plans.jobs import assign_fact_keys
    keys = assign_fact_keys(_tie_star(spark)).filter(F.col("fact") == "fact_prescriptions").orderBy("fact_key")
    assert [(r.fact_key, r.grain_1) for r in keys.collect()] == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_measure_slicer_equals_filtering_the_full_grain(spark):
    from fieldkpi.operators import measures
    rows = {**geography(2), **catalogue()}
    rows["fact_prescriptions"] = [rx(1, 202401, 2, 20), rx(2, 202402, 3, 30), rx(1, 202402, 1, 10)]
    star = star_of(spark, **rows)
    sliced = measures.sales_measures(star, by=("month_id",), where="month_id = 202402").collect()
    full = [r for r in measures.sales_measures(star, by=("month_id",)).collect() if r.month_id == 202402]
    assert sliced == full and sliced[0].units == 4


def test_measures_reject_columns_a_fact_cannot_reach(spark):
    import pytest
    from fieldkpi.operators import measures
    star = star_of(spark, **{**geography(1), **catalogue()})
    with pytest.raises(ValueError):
        measures.market_measures(star, by=("product_id",))


def test_period_flags_bands_and_windows(spark):
    from fieldkpi.functions.calendar import period_flags
    flags = {r.month_id: r for r in period_flags(build_calendar(spark)).collect()}
    assert flags[202412].period_band == "TTM" and flags[202301].period_band == "PY"
    assert flags[202212].period_band is None
    assert flags[202206].first6 and not flags[202207].first6 and flags[202407].last6 and flags[202212].first12


def test_serial_key_is_dense_in_order(spark):
    from fieldkpi.functions.ranking import with_serial_key
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    out = with_serial_key(df, "row_id", [F.col("k").asc()]).orderBy("row_id").collect()
    assert [(r.row_id, r.k) for r in out] == [(1, 1), (2, 2), (3, 3)]


def test_time_measures_by_hand(spark):
    from fieldkpi.operators import measures
    rows = {**geography(1), **catalogue()}
    # Revenue in 2023-01, 2023-03 and 2024-01 only.
    rows["fact_prescriptions"] = [rx(1, 202301, 1, 100), rx(1, 202303, 1, 300), rx(1, 202401, 1, 50)]
    out = {r.month_id: r for r in measures.time_measures(star_of(spark, **rows)).collect()}
    assert sorted(out) == [202301, 202303, 202401]
    assert out[202303].rolling_12m == money(400) and out[202303].same_month_ly is None
    assert out[202303].avg_3m == 200.0
    # 2024-01 looks back to 2023-02, so 2023-01 drops out of the rolling year.
    assert out[202401].rolling_12m == money(350) and out[202401].same_month_ly == money(100)
    assert abs(out[202401].yoy_ratio - (-0.5)) < 1e-12 and out[202401].avg_3m == 50.0


def test_return_bands_are_strict_at_one_and_two(spark):
    from fieldkpi.operators import diagnostics
    rows = {**geography(1), **catalogue()}
    rows["dim_campaign"] = [(1, 11, "A", "Print & Conferences", "O", 202401, 202412),
                            (2, 11, "B", "Digital & CME", "O", 202401, 202412),
                            (3, 11, "C", "Field Samples", "O", 202401, 202412)]
    # ROI = conversions x 5000 / spend: exactly 1, exactly 2, and 0.5.
    rows["fact_marketing_spend"] = [(1, 11, 1, 202401, money(5000), 9, 1, T0),
                                    (2, 11, 1, 202401, money(5000), 9, 2, T0),
                                    (3, 11, 1, 202401, money(10000), 9, 1, T0)]
    bands = {r.channel: r.band for r in diagnostics.channel_economics(star_of(spark, **rows)).collect()}
    assert bands == {"Print & Conferences": "between", "Digital & CME": "between", "Field Samples": "below 1"}


def test_white_space_folds_specialty_text_and_floors_at_zero(spark):
    rows = {**geography(3, panel={1: 10, 2: 10, 3: 10}), **catalogue()}
    rows["dim_doctor"] = [(1, None, 10, "Dr 1", " Physician ", 1, 10, False),
                          (2, None, 10, "Dr 2", "physician", 1, 10, False),
                          (3, None, 10, "Dr 3", "Physician", 1, 10, False)]
    rows["fact_prescriptions"] = [rx(1, 202406, 10, 100), rx(2, 202406, 20, 200), rx(3, 202406, 30, 300)]
    ws = {r.doctor_id: r for r in opportunity.doctor_white_space(star_of(spark, **rows)).collect()}
    assert {r.spec for r in ws.values()} == {"physician"}
    # Units per patient 1, 2, 3: the P75 is 2.5, so potentials are 25 units at a price of 10.
    assert [round(ws[d].white_space_value, 9) for d in (1, 2, 3)] == [150.0, 50.0, 0.0]


def test_best_and_worst_grower_ties_go_to_the_smaller_brand(spark):
    from fieldkpi.operators import diagnostics
    rows = geography(1)
    rows["dim_therapeutic_area"] = [(1, "Cardiometabolic", "Flat")]
    rows["dim_product"] = [(p, 1, name, "M", "Tablet", money(10), money(4), dt.date(2015, 1, 1), "Mature")
                           for p, name in ((11, "Beta"), (12, "Alpha"), (13, "Gamma"))]
    # Beta and Alpha both double; Gamma halves.
    rows["fact_prescriptions"] = [rx(1, 202306, 1, 100, product=11), rx(1, 202406, 1, 200, product=11),
                                  rx(1, 202306, 1, 50, product=12), rx(1, 202406, 1, 100, product=12),
                                  rx(1, 202306, 1, 100, product=13), rx(1, 202406, 1, 50, product=13)]
    out = {r.brand_name: (r.is_best, r.is_worst) for r in diagnostics.brand_growth(star_of(spark, **rows)).collect()}
    assert out == {"Alpha": (True, False), "Beta": (False, False), "Gamma": (False, True)}


def test_a_region_without_sales_is_led_by_a_zero_revenue_doctor(spark):
    rows = {**geography(2), **catalogue()}
    rows["dim_region"].append((2, 2, "Southern Highlands", "Region B", "State B", 101))
    rows["dim_territory"].append((20, 2, 501, "T2", "City", "Metro"))
    rows["dim_doctor"].append((7, None, 20, "Dr 7", "Physician", 3, 50, False))
    rows["fact_prescriptions"] = [rx(1, 202406, 5, 50)]
    leaders = {r.region_id: (r.doctor_id, r.ttm_rev_lakh) for r in analysis.region_leaders(star_of(spark, **rows)).collect()}
    assert leaders == {1: (1, 0.0), 2: (7, 0.0)}
