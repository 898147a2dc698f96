"""One function per report, each taking a Spark session and a folder of raw extracts.

These are the public entry points: ``top_prescribers(spark, "/data/latest")``
returns a DataFrame whose plan reads the folder, cleans the tables and
computes the report; reports that rank or score also run some jobs at once. Keyword arguments pass through to the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldkpi.operators import (
    activity,
    analysis,
    arrivals,
    campaigns,
    clean,
    diagnostics,
    forecasting,
    growth,
    measures,
    opportunity,
    planning,
    quality,
    routines,
    segmentation,
    views,
)
from fieldkpi.settings import BUDGET_OF_REVENUE, BUDGET_SHARES, CRORE, REVENUE_TARGET_CR
from fieldkpi.plans.star import load_clean_star
from fieldkpi.sources.tables import read_star, read_table


# ---------------------------------------------------------------- cleaning

def clean_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prescription fact: impossible rows dropped, first load kept per grain."""
    return clean.clean_prescriptions(read_table(spark, data_dir, "fact_prescriptions"))


def clean_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed doctor dimension with the hospital key parsed."""
    return clean.clean_doctors(read_table(spark, data_dir, "dim_doctor"))


# ---------------------------------------------------------------- KPI views

def doctor_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.doctor_geo(load_clean_star(spark, data_dir))


def rx_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.rx_enriched(load_clean_star(spark, data_dir))


def doctor_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.doctor_kpi(load_clean_star(spark, data_dir))


def territory_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.territory_kpi(load_clean_star(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.product_performance(load_clean_star(spark, data_dir))


def region_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.region_market_share(load_clean_star(spark, data_dir))


def marketing_roi(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return views.marketing_roi(load_clean_star(spark, data_dir), **kw)


def monthly_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.monthly_portfolio(load_clean_star(spark, data_dir))


def doctor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.doctor_summary(load_clean_star(spark, data_dir))


# ---------------------------------------------------------------- business queries

def top_prescribers(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return analysis.top_prescribers(load_clean_star(spark, data_dir), **kw)


def region_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.region_leaders(load_clean_star(spark, data_dir))


def decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.decile_migration(load_clean_star(spark, data_dir))


def hospital_ranking(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return analysis.hospital_ranking(load_clean_star(spark, data_dir), **kw)


def regional_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.regional_scorecard(load_clean_star(spark, data_dir))


def portfolio_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.portfolio_momentum(load_clean_star(spark, data_dir))


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.zone_rollup(load_clean_star(spark, data_dir))


def weakest_share_cells(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return analysis.weakest_share_cells(load_clean_star(spark, data_dir), **kw)


def product_rank_in_ta(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.product_rank_in_ta(load_clean_star(spark, data_dir))


def roi_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.roi_ladder(load_clean_star(spark, data_dir))


def mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.mix_shift(load_clean_star(spark, data_dir))


def voice_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.voice_vs_market(load_clean_star(spark, data_dir))


def rep_scorecard(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return analysis.rep_scorecard(load_clean_star(spark, data_dir), **kw)


def coverage_gap_watchlist(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return analysis.coverage_gap_watchlist(load_clean_star(spark, data_dir), **kw)


def call_decile_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.call_decile_response(load_clean_star(spark, data_dir))


def effort_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.effort_correlation(load_clean_star(spark, data_dir))


# ---------------------------------------------------------------- table functions and procedures

def top_doctors(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return routines.top_doctors(load_clean_star(spark, data_dir), **kw)


def top_hospitals(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return routines.top_hospitals(load_clean_star(spark, data_dir), **kw)


def underserved_territories(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return routines.underserved_territories(load_clean_star(spark, data_dir), **kw)


def data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return routines.data_summary(load_clean_star(spark, data_dir))


# ---------------------------------------------------------------- diagnostics

def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.revenue_trend(load_clean_star(spark, data_dir))


def brand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.brand_growth(load_clean_star(spark, data_dir))


def lifecycle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.lifecycle_mix(load_clean_star(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.revenue_concentration(load_clean_star(spark, data_dir))


def white_space_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.white_space_doctors(load_clean_star(spark, data_dir))


def effort_corr_ttm(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.effort_corr_ttm(load_clean_star(spark, data_dir))


def call_diminishing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.call_diminishing_returns(load_clean_star(spark, data_dir))


def territory_coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.territory_coverage_flags(load_clean_star(spark, data_dir))


def channel_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.channel_economics(load_clean_star(spark, data_dir))


def share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.share_trend(load_clean_star(spark, data_dir))


# ---------------------------------------------------------------- data-quality checks
# Structural checks audit the tables as given (here: the raw extracts, with the
# doctor's hospital key parsed); plausibility and planted-pattern checks read
# the cleaned tables.

def _raw_star(spark: SparkSession, data_dir: str):
    star = read_star(spark, data_dir)
    return star.with_tables(dim_doctor=clean.clean_doctors(star.dim_doctor))


def fk_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fk_orphan_check(_raw_star(spark, data_dir))


def grain_surplus_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grain_surplus_check(_raw_star(spark, data_dir))


def business_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.business_rule_check(_raw_star(spark, data_dir))


def entity_count_check(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return quality.entity_count_check(_raw_star(spark, data_dir), **kw)


def rx_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rx_not_null_check(_raw_star(spark, data_dir))


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.contract_check(_raw_star(spark, data_dir))


def revenue_target_check(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return quality.revenue_target_check(load_clean_star(spark, data_dir), **kw)


def spend_ratio_check(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return quality.spend_ratio_check(load_clean_star(spark, data_dir), **kw)


def effort_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.effort_bias_check(load_clean_star(spark, data_dir))


def diminishing_returns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.diminishing_returns_check(load_clean_star(spark, data_dir))


def underserved_check(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return quality.underserved_check(load_clean_star(spark, data_dir), **kw)


def brand_divergence_check(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return quality.brand_divergence_check(load_clean_star(spark, data_dir), **kw)


def channel_skew_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.channel_skew_check(load_clean_star(spark, data_dir))


def share_erosion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.share_erosion_check(load_clean_star(spark, data_dir))


def assign_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldkpi.plans import jobs
    return jobs.assign_fact_keys(load_clean_star(spark, data_dir))


# ---------------------------------------------------------------- opportunity sizing


def doctor_white_space(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.doctor_white_space(load_clean_star(spark, data_dir), **kw)


def white_space_total(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.white_space_total(load_clean_star(spark, data_dir), **kw)


def market_by_ta(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.market_by_ta(load_clean_star(spark, data_dir), **kw)


def share_recapture(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.share_recapture(load_clean_star(spark, data_dir), **kw)


def reallocation_uplift(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.reallocation_uplift(load_clean_star(spark, data_dir), **kw)


def opportunity_bridge(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.opportunity_bridge(load_clean_star(spark, data_dir), **kw)


def region_metrics(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.region_metrics(load_clean_star(spark, data_dir), **kw)


def laggard_regions(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.laggard_regions(load_clean_star(spark, data_dir), **kw)


def top_white_space_regions(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.top_white_space_regions(load_clean_star(spark, data_dir), **kw)


def product_metrics(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.product_metrics(load_clean_star(spark, data_dir), **kw)


def recommended_mix(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.recommended_mix(load_clean_star(spark, data_dir), **kw)


def potential_index(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.potential_index(load_clean_star(spark, data_dir), **kw)


def opportunity_score(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return opportunity.opportunity_score(load_clean_star(spark, data_dir), **kw)


# ---------------------------------------------------------------- dashboard extracts and measures


def monthly_revenue_extract(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.monthly_revenue_extract(load_clean_star(spark, data_dir), **kw)


def product_revenue_extract(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.product_revenue_extract(load_clean_star(spark, data_dir), **kw)


def region_revenue_extract(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.region_revenue_extract(load_clean_star(spark, data_dir), **kw)


def sales_measures(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.sales_measures(load_clean_star(spark, data_dir), **kw)


def time_measures(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.time_measures(load_clean_star(spark, data_dir), **kw)


def market_measures(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.market_measures(load_clean_star(spark, data_dir), **kw)


def field_measures(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.field_measures(load_clean_star(spark, data_dir), **kw)


def marketing_measures(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.marketing_measures(load_clean_star(spark, data_dir), **kw)


def dashboard_measures(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.dashboard_measures(load_clean_star(spark, data_dir), **kw)


def opportunity_measures(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.opportunity_measures(load_clean_star(spark, data_dir), **kw)


def coverage_rag(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.coverage_rag(load_clean_star(spark, data_dir), **kw)


def geo_drill(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return measures.geo_drill(load_clean_star(spark, data_dir), **kw)


# ---------------------------------------------------------------- planning


def allocate_calls(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.allocate_calls(load_clean_star(spark, data_dir), **kw)


def spend_intensity(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.spend_intensity(load_clean_star(spark, data_dir), **kw)


def growth_kpis(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.growth_kpis(load_clean_star(spark, data_dir), **kw)


def efficiency_kpis(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.efficiency_kpis(load_clean_star(spark, data_dir), **kw)


def reallocate_calls(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.reallocate_calls(load_clean_star(spark, data_dir), **kw)


def value_deciles(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.value_deciles(load_clean_star(spark, data_dir), **kw)


def nine_box(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.nine_box(load_clean_star(spark, data_dir), **kw)


def approx_coverage_thresholds(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.approx_coverage_thresholds(load_clean_star(spark, data_dir), **kw)


def approx_active_doctors(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return planning.approx_active_doctors(read_star(spark, data_dir), **kw)


def phase_budget(spark: SparkSession, data_dir: str, budget=None) -> DataFrame:
    """Phase per-channel budgets for the whole history; by default the planned share of target revenue."""
    star = load_clean_star(spark, data_dir)
    if budget is None:
        whole = REVENUE_TARGET_CR * CRORE * BUDGET_OF_REVENUE * star.calendar.history_months / 12
        budget = {channel: whole * share for channel, share in BUDGET_SHARES.items()}
    return planning.phase_budget(star, budget)


def calibrate_to_total(spark: SparkSession, data_dir: str, target_cr: float = REVENUE_TARGET_CR) -> DataFrame:
    return planning.calibrate_to_total(load_clean_star(spark, data_dir), target_cr)


def revenue_forecast(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return forecasting.revenue_forecast(load_clean_star(spark, data_dir), **kw)


def doctor_segmentation(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return segmentation.doctor_segmentation(load_clean_star(spark, data_dir), **kw)


def date_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures at year, quarter and month level with a grand total."""
    return measures.drill(load_clean_star(spark, data_dir), "date")


def product_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures at therapeutic-area and product level with a grand total."""
    return measures.drill(load_clean_star(spark, data_dir), "product")


def territory_workload(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Calls a month the priority-tier cadence requires in each rep's territory, against the rep's target."""
    return planning.territory_workload(load_clean_star(spark, data_dir), **kw)


# ---------------------------------------------------------------- campaigns, activity and arrivals

def channel_mix(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return campaigns.channel_mix(load_clean_star(spark, data_dir), **kw)


def campaign_scorecard(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return campaigns.campaign_scorecard(load_clean_star(spark, data_dir), **kw)


def rep_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rep_activity(load_clean_star(spark, data_dir))


def prescriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.prescriber_retention(load_clean_star(spark, data_dir))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.month_completeness(load_clean_star(spark, data_dir))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_drivers(load_clean_star(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str, segments: DataFrame | None = None) -> DataFrame:
    return segmentation.segment_summary(load_clean_star(spark, data_dir), segments)
