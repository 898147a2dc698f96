"""Planning operators: call allocation and re-allocation, budget phasing,
spend intensity, calibration to a control total, growth and efficiency KPIs,
value deciles, the nine-box grid and approximate large-scale statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.functions.calendar import in_period
from fieldkpi.functions import ranking
from fieldkpi.functions.stats import pct, ratio, scaled, zscore
from fieldkpi.operators import opportunity, views
from fieldkpi.operators.clean import drop_impossible
from fieldkpi.operators.views import MONEY, view_sql
from fieldkpi.settings import CRORE, MARGIN_PER_CONVERSION
from fieldkpi.sources.schemas import FACT_MEASURES
from fieldkpi.sources.tables import Star, durable

CADENCE = {"P1": 18, "P2": 9, "P3": 3}  # calls a year for each priority tier


def _month_idx(col: str) -> Column:
    return (F.floor(F.col(col) / 100) * 12 + F.col(col) % 100 - 1).cast("int")


def _month_of_idx(idx: Column) -> Column:
    return (F.floor(idx / 12) * 100 + idx % 12 + 1).cast("int")


def allocate_calls(star: Star, underinvested: Sequence[int] = (), volume_weight: float = 0.72,
                   potential_weight: float = 0.28, cap: float = 6) -> DataFrame:
    """Monthly call plan: each rep's target split over its doctors by a softmax of z-scored volume and potential.

    z-scores, softmax denominators and targets are per-rep aggregates joined
    back, so a rep with a third of all doctors is reduced map-side.
    """
    reps = star.dim_sales_rep.select("rep_id", "territory_id", "monthly_call_target", "employment_status")
    d = star.dim_doctor.select("doctor_id", "territory_id").join(reps, "territory_id")
    vol = views.rx_by_doctor(star, star.calendar.ttm).select("doctor_id", "units")
    pi = opportunity.potential_index(star).select("doctor_id", "potential_index")
    df = (d.join(vol, "doctor_id", "left").join(pi, "doctor_id", "left")
          .withColumn("volume", F.coalesce(F.col("units"), F.lit(0)).cast("double")))
    df = zscore(df, "volume", "z_vol", by=["rep_id"])
    df = zscore(df, "potential_index", "z_pot", by=["rep_id"])
    df = df.withColumn("w", F.exp(F.lit(volume_weight) * F.col("z_vol") + F.lit(potential_weight) * F.col("z_pot")))
    sums = df.groupBy("rep_id").agg(F.sum("w").alias("w_sum"))
    df = df.join(sums, "rep_id")
    planned = F.col("monthly_call_target") * F.col("w") / F.col("w_sum")
    if underinvested:
        planned = F.when(F.col("territory_id").isin(list(underinvested)), planned / 2).otherwise(planned)
    planned = (F.when(F.col("employment_status") == "Vacant", F.lit(0.0))
               .when(F.col("employment_status") == "On-Leave", planned / 2).otherwise(planned))
    planned = F.least(F.greatest(planned, F.lit(0.0)), F.lit(float(cap)))
    out = df.select("rep_id", "doctor_id", planned.alias("planned"))
    out = out.withColumn("calls_planned", F.bround(F.col("planned"), 0).cast("int"))
    return out.filter(F.col("calls_planned") >= 1)


def phase_budget(star: Star, budget: dict[str, float] | DataFrame) -> DataFrame:
    """Each channel's budget split equally over its campaigns and their flight months, then over
    every region by doctor count (a region without doctors weighs 1).

    ``budget`` maps channel to a whole-history amount, or is a (channel, budget)
    DataFrame; a channel without one gets 0. The campaign-month side is bounded by the campaign catalogue and
    the history length, so it is broadcast against the regions; the output is,
    by definition, one row per campaign, flight month and region.
    """
    spark = star.spark
    if isinstance(budget, dict):
        budget = spark.createDataFrame([(k, float(v)) for k, v in budget.items()], "channel string, budget double")
    camp = star.dim_campaign.select("campaign_id", "channel", "start_month_id", "end_month_id")
    n_camp = camp.groupBy("channel").agg(F.count(F.lit(1)).alias("n_campaigns"))
    months = F.sequence(_month_idx("start_month_id"), _month_idx("end_month_id"))
    flights = (camp.join(n_camp, "channel").join(budget, "channel", "left")
               .withColumn("n_months", F.size(months))
               .select("campaign_id", (F.coalesce("budget", F.lit(0.0)) / F.col("n_campaigns") / F.col("n_months")).alias("per_month"),
                       F.explode(months).alias("idx"))
               .select("campaign_id", "per_month", _month_of_idx(F.col("idx")).alias("month_id")))
    docs = (star.dim_doctor.select("territory_id").join(star.dim_territory.select("territory_id", "region_id"),
                                                        "territory_id").groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("doctors")))
    weights = (star.dim_region.select("region_id").join(docs, "region_id", "left")
               .select("region_id", F.coalesce(F.col("doctors"), F.lit(1)).cast("double").alias("w")))
    total_w = weights.select(F.sum("w")).scalar()
    grid = weights.crossJoin(F.broadcast(flights))
    return grid.select("campaign_id", "region_id", "month_id",
                       (F.col("per_month") * F.col("w") / total_w).alias("planned_spend"))


def spend_intensity(star: Star) -> DataFrame:
    """Spend per (product, region, month) over the full grid, empty cells 0, min-max scaled over the grid.

    The grid's product-month side is bounded by the catalogue and the history
    length and is broadcast against the regions.
    """
    months = F.array(*[F.lit(m) for m in star.calendar.months()])
    pm = star.dim_product.select("product_id", F.explode(months).alias("month_id"))
    # The output is the full grid by definition; its product-month side has a fixed size.
    grid = star.dim_region.select("region_id").crossJoin(F.broadcast(pm))
    spend = star.fact_marketing_spend.groupBy("product_id", "region_id", "month_id").agg(F.sum("spend").alias("spend"))
    out = grid.join(spend, ["product_id", "region_id", "month_id"], "left").select(
        "product_id", "region_id", "month_id", F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY).alias("spend"))
    out = durable(out)
    b = out.agg(F.struct(F.min("spend").cast("double").alias("lo"),
                         F.max("spend").cast("double").alias("hi")).alias("b")).select("b").scalar()
    return out.withColumn("intensity", scaled(F.col("spend").cast("double"), b.getField("lo"), b.getField("hi")))


def calibrate_to_total(star: Star, target_cr: float) -> DataFrame:
    """TTM units per (doctor, product) scaled so that list-price revenue equals ``target_cr`` crore."""
    p = star.dim_product.select("product_id", "unit_price")
    pairs = (star.fact_prescriptions.filter(in_period(star.calendar.ttm)).join(p, "product_id")
             .groupBy("doctor_id", "product_id", "unit_price").agg(F.sum("units_prescribed").cast("long").alias("units")))
    pairs = durable(pairs)
    total = pairs.select(F.sum(F.col("units") * F.col("unit_price"))).scalar()
    scale = ratio(F.lit(float(target_cr) * 1e7), total)
    return pairs.select("doctor_id", "product_id", "units", "unit_price",
                        (F.col("units").cast("double") * scale).alias("scaled_units"))


GROWTH_COLUMNS = ("doctor_id", "territory_id", "region_id", "zone_name", "ta_id")


def growth_kpis(star: Star, by: Sequence[str] = ("region_id", "ta_id")) -> DataFrame:
    """Unit YoY %, share change in basis points and competitor pressure at ``by``."""
    bad = [c for c in by if c not in GROWTH_COLUMNS]
    if bad:
        raise ValueError(f"growth KPIs cannot be grouped by {bad}")
    cal = star.calendar
    m = F.col("month_id")
    rx = views.rx_enriched(star).filter(in_period(cal.ttm + cal.py)).groupBy(*by).agg(
        F.sum(F.when(m.isin(cal.ttm), F.col("units_prescribed"))).alias("ttm_units"),
        F.sum(F.when(m.isin(cal.py), F.col("units_prescribed"))).alias("py_units"))
    comp = (star.fact_competitor_rx.filter(in_period(cal.ttm + cal.py)).join(views.doctor_geo(star), "doctor_id")
            .groupBy(*by).agg(F.sum(F.when(m.isin(cal.ttm), F.col("competitor_units"))).alias("ttm_comp"),
                              F.sum(F.when(m.isin(cal.py), F.col("competitor_units"))).alias("py_comp")))
    out = rx.join(comp, list(by), "full")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("ttm_units", "py_units", "ttm_comp", "py_comp")}
    share_ttm = ratio(z["ttm_units"], z["ttm_units"] + z["ttm_comp"])
    share_py = ratio(z["py_units"], z["py_units"] + z["py_comp"])
    return out.select(
        *by, *[z[c].alias(c) for c in z], pct(z["ttm_units"] - z["py_units"], z["py_units"]).alias("unit_yoy_pct"),
        share_ttm.alias("share_ttm"), share_py.alias("share_py"),
        ((share_ttm - share_py) * 10000).alias("share_change_bps"),
        ratio(z["ttm_comp"], z["ttm_units"] + z["ttm_comp"]).alias("competitor_pressure"))


def efficiency_kpis(star: Star, margin: float = MARGIN_PER_CONVERSION) -> DataFrame:
    """Per region: calls per covered doctor, call-to-prescriber conversion, lead conversion, net ROI,
    spend per unit and per new prescriber. Facts are reduced per doctor before any combination."""
    geo = views.doctor_geo(star).select("doctor_id", "region_id")
    first_month = star.calendar.months()[0]
    calls = star.fact_sales_calls.groupBy("doctor_id").agg(
        F.sum("calls_made").alias("calls_made"),
        F.min(F.when(F.col("calls_made") > 0, F.col("month_id"))).alias("first_call"))
    rx = star.fact_prescriptions.groupBy("doctor_id").agg(
        F.min("month_id").alias("first_rx"), F.max("month_id").alias("last_rx"),
        F.sum("units_prescribed").alias("units"))
    # Only doctors with a call or an Rx row place their region in the output.
    per_doc = (geo.join(calls, "doctor_id", "left").join(rx, "doctor_id", "left")
               .filter(F.col("calls_made").isNotNull() | F.col("first_rx").isNotNull()))
    called = F.col("first_call").isNotNull()
    doc = per_doc.groupBy("region_id").agg(
        F.count_if(called).alias("called"), F.sum("calls_made").alias("calls_made"),
        F.count_if(called & (F.col("last_rx") >= F.col("first_call"))).alias("converted"),
        F.sum("units").alias("units"), F.count_if(F.col("first_rx") > first_month).alias("new_prescribers"))
    spend = star.fact_marketing_spend.groupBy("region_id").agg(
        F.sum("spend").alias("spend"), F.sum("leads").alias("leads"), F.sum("conversions").alias("conversions"))
    out = doc.join(spend, "region_id", "full")
    return out.select(
        "region_id", ratio(F.col("calls_made"), F.col("called")).alias("calls_per_covered_doctor"),
        ratio(F.col("converted"), F.col("called")).alias("call_conversion"),
        ratio(F.col("conversions"), F.col("leads")).alias("lead_conversion"),
        ratio(F.col("conversions") * F.lit(margin) - F.col("spend"), F.col("spend")).alias("net_roi"),
        ratio(F.col("spend"), F.col("units")).alias("spend_per_unit"),
        ratio(F.col("spend"), F.col("new_prescribers")).alias("spend_per_new_prescriber"))


def reallocate_calls(star: Star, cadence: dict[str, float] | None = None) -> DataFrame:
    """Re-split each rep's TTM calls over its doctors by priority-tier cadence; rep workload."""
    cadence = cadence or CADENCE
    reps = star.dim_sales_rep.select("rep_id", "territory_id", "monthly_call_target")
    d = star.dim_doctor.select("doctor_id", "territory_id").join(reps, "territory_id")
    ds = views.doctor_summary(star).select("doctor_id", "ttm_calls")
    tiers = opportunity.opportunity_score(star).select("doctor_id", "priority_tier")
    cad = F.lit(None).cast("double")
    for tier, value in cadence.items():
        cad = F.when(F.col("priority_tier") == tier, F.lit(float(value))).otherwise(cad)
    df = d.join(ds, "doctor_id").join(tiers, "doctor_id").withColumn("cadence", cad)
    per_rep = df.groupBy("rep_id").agg(F.sum("ttm_calls").alias("total"), F.sum("cadence").alias("cad_sum"))
    df = df.join(per_rep, "rep_id")
    return df.select(
        "rep_id", "doctor_id", "priority_tier", F.col("ttm_calls").alias("current_calls"),
        (F.col("total") * F.col("cadence") / F.col("cad_sum")).alias("new_calls"),
        ratio(F.col("cad_sum"), F.lit(12) * F.col("monthly_call_target")).alias("workload"))


def share_out_calls(doctors: DataFrame, cap: int) -> DataFrame:
    """Deal each rep's ``total`` calls to doctors in proportion to ``cadence``, none above ``cap``, in whole calls.

    ``doctors`` has rep_id, doctor_id, cadence and total (whole numbers, total at most ``cap`` for each doctor). What the
    cap cuts off goes to the rep's other doctors. Fractions are compared exactly, as remainders of one division per rep;
    the largest ones, of equals those of smaller doctor ids, are rounded up until the calls sum to the total.
    """
    by_cadence = Window.partitionBy("rep_id").orderBy(F.desc("cadence"))
    tiers = doctors.groupBy("rep_id", "total", "cadence").agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(by_cadence.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tiers = tiers.select("rep_id", "cadence", (F.col("total") - cap * above).alias("rest"),
                         F.sum(F.col("n") * F.col("cadence")).over(by_cadence.rowsBetween(0, Window.unboundedFollowing)).alias("weight"))
    # The most frequent tier whose share stays within the cap; all tiers above it get the cap.
    uncapped = tiers.where(F.col("rest") * F.col("cadence") <= cap * F.col("weight")).groupBy("rep_id").agg(
        F.max(F.struct("cadence", "rest", "weight")).alias("u"))
    dealt = doctors.join(uncapped, "rep_id")
    capped, part = F.col("cadence") > F.col("u.cadence"), F.col("u.rest") * F.col("cadence")
    dealt = dealt.select("rep_id", "doctor_id", "total", F.when(capped, cap).otherwise(F.floor((part - part % F.col("u.weight")) / F.col("u.weight"))).alias("whole"),
                         F.when(capped, 0).otherwise(part % F.col("u.weight")).alias("left"))
    rep = Window.partitionBy("rep_id")
    place = F.row_number().over(rep.orderBy(F.desc("left"), "doctor_id"))
    short = F.col("total") - F.sum("whole").over(rep)
    return dealt.select("rep_id", "doctor_id", (F.col("whole") + F.when(place <= short, 1).otherwise(0)).cast("int").alias("calls_planned"))


def doctor_call_plan(star: Star, cap: int = 6, cadence: dict[str, int] | None = None, scores: DataFrame | None = None) -> DataFrame:
    """A month's calls on every doctor of each rep's territory, using the rep's full target (half of it on leave, none if vacant).

    ``scores``, here and below, is a table like that of ``opportunity_score``, if one is already computed.
    """
    scores = opportunity.opportunity_score(star) if scores is None else scores
    tiers = scores.select("doctor_id", "priority_tier")
    calls = views.doctor_summary(star).select("doctor_id", (F.col("ttm_calls") / 12).alias("current_calls"))
    often = reduce(lambda c, tier: F.when(F.col("priority_tier") == tier[0], int(tier[1])).otherwise(c), (cadence or CADENCE).items(), F.lit(0))
    target = F.greatest(F.col("monthly_call_target").cast("int"), F.lit(0))
    target = F.when(F.col("employment_status") == "Vacant", 0).when(F.col("employment_status") == "On-Leave", F.floor(target / 2)).otherwise(target)
    reps = star.dim_sales_rep.select("rep_id", "territory_id", F.coalesce(target, F.lit(0)).cast("bigint").alias("target"))
    sizes = star.dim_doctor.groupBy("territory_id").agg(F.count("*").alias("n"))
    doctors = durable(star.dim_doctor.select("doctor_id", "territory_id").join(reps, "territory_id").join(sizes, "territory_id")
                      .join(tiers, "doctor_id").join(calls, "doctor_id")
                      .select("rep_id", "doctor_id", "priority_tier", "current_calls", often.cast("bigint").alias("cadence"),
                              F.least("target", F.col("n") * cap).alias("total")))
    return doctors.join(share_out_calls(doctors, cap), ["rep_id", "doctor_id"]).select(
        "rep_id", "doctor_id", "priority_tier", "current_calls", "calls_planned")


def territory_plan(star: Star, scores: DataFrame | None = None, white_space: DataFrame | None = None) -> DataFrame:
    """Which territories need a rep, more calls or fewer calls, given what their doctors could still prescribe.

    ``Deploy`` where the post has no rep or is vacant; ``Reinforce`` where white space is above the median and calls per doctor in the
    lowest quarter; ``Trim`` where white space is below the median and calls per doctor in the highest quarter; else ``Keep``.
    Medians and quarters are those of the territories with doctors.
    """
    if scores is None or white_space is None:
        sales = opportunity.doctor_sales(star)
        white_space = opportunity.doctor_white_space(star, sales=sales) if white_space is None else white_space
        scores = opportunity.opportunity_score(star, white_space=white_space, sales=sales) if scores is None else scores
    calls = views.calls_by_doctor(star, star.calendar.ttm).select("doctor_id", "calls")
    doctors = (star.dim_doctor.select("doctor_id", "territory_id").join(calls, "doctor_id", "left")
               .join(scores.select("doctor_id", "priority_tier"), "doctor_id", "left")
               .join(white_space.select("doctor_id", "white_space_value"), "doctor_id", "left")
               .groupBy("territory_id").agg(F.count("*").alias("doctors"), F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"),
                                            F.count_if(F.col("priority_tier") == "P1").alias("p1_doctors"), F.sum("white_space_value").alias("value")))
    posts = (star.dim_territory.select("territory_id", "region_id").join(star.dim_region.select("region_id"), "region_id")
             .join(star.dim_sales_rep.select("territory_id", "rep_id", "employment_status"), "territory_id", "left"))
    # Read for the percentiles and again for the territories they are compared with.
    plan = durable(posts.join(doctors, "territory_id", "left").select(
        "territory_id", "region_id", "rep_id", "employment_status", F.coalesce("doctors", F.lit(0)).alias("doctors"),
        ratio("calls", "doctors").alias("calls_per_doctor"), F.coalesce("p1_doctors", F.lit(0)).alias("p1_doctors"),
        (F.coalesce("value", F.lit(0.0)) / CRORE).alias("white_space_cr")))
    cuts = ranking.percentiles_of(plan.where("doctors > 0"), {
        "middle": ("white_space_cr", 0.5), "few": ("calls_per_doctor", 0.25), "many": ("calls_per_doctor", 0.75)})
    cut = cuts.select(F.struct("middle", "few", "many")).scalar()
    space, effort = F.col("white_space_cr"), F.col("calls_per_doctor")
    action = (F.when(F.col("rep_id").isNull() | (F.col("employment_status") == "Vacant"), "Deploy")
              .when((space > cut["middle"]) & (effort < cut["few"]), "Reinforce")
              .when((space < cut["middle"]) & (effort > cut["many"]), "Trim").otherwise("Keep"))
    return plan.select("territory_id", "region_id", "rep_id", "doctors", "calls_per_doctor", "p1_doctors", "white_space_cr", action.alias("action"))


HOSPITAL_TIERS = ("Platinum", "Gold", "Silver", "Bronze")


def hospital_segments(star: Star) -> DataFrame:
    """Every hospital with its doctors' TTM revenue and its tier: a quarter of the hospitals each, the most valuable first."""
    revenue = views.doctor_kpi(star).select("doctor_id", "ttm_revenue")
    value = star.dim_doctor.select("doctor_id", "hospital_id").join(revenue, "doctor_id").groupBy("hospital_id").agg(F.sum("ttm_revenue").alias("value"))
    hospitals = star.dim_hospital.select("hospital_id").join(value, "hospital_id", "left").select(
        "hospital_id", F.coalesce("value", F.lit(0)).cast(MONEY).alias("value"))
    placed = ranking.ordered(hospitals, [F.col("value").desc(), F.col("hospital_id").asc()])
    return placed.select("hospital_id", "value", F.element_at(F.array(*map(F.lit, HOSPITAL_TIERS)), ranking.ntile(4)).alias("tier"))


def value_deciles(star: Star, within: str = "region") -> DataFrame:
    """Doctor value deciles (NTILE by value descending, ties by doctor_id) within each region or TA."""
    if within == "region":
        members = views.doctor_kpi(star).select(F.col("region_id").alias("group_id"), "doctor_id",
                                                F.col("ttm_revenue").alias("value"))
    elif within == "ta":
        rx = views.rx_enriched(star).filter(in_period(star.calendar.ttm))
        members = rx.groupBy(F.col("ta_id").alias("group_id"), "doctor_id").agg(
            F.sum("revenue").cast(MONEY).alias("value"))
    else:
        raise ValueError("within must be 'region' or 'ta'")
    o = ranking.ordered(members, [F.col("value").desc(), F.col("doctor_id").asc()], group="group_id")
    return o.select("group_id", "doctor_id", "value", ranking.ntile(10).alias("decile"))


def nine_box(star: Star) -> DataFrame:
    """Doctor counts in a 3 x 3 grid of potential tercile against TTM value tercile."""
    dk = views.doctor_kpi(star).select("doctor_id", "ttm_revenue")
    pi = opportunity.potential_index(star).select("doctor_id", "potential_index")
    df = dk.join(pi, "doctor_id")
    names = F.array(F.lit("High"), F.lit("Medium"), F.lit("Low"))
    terciles = ranking.tiles(df, "doctor_id", {"pot": "potential_index", "val": "ttm_revenue"}, 3)
    tiers = terciles.select(F.element_at(names, F.col("pot")).alias("potential_tier"),
                            F.element_at(names, F.col("val")).alias("value_tier"))
    return tiers.groupBy("potential_tier", "value_tier").agg(F.count(F.lit(1)).alias("doctors"))


def approx_coverage_thresholds(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate P25/P50 thresholds of the coverage and white-space screens (bounded memory)."""
    def thresholds(df: DataFrame, *wanted: tuple[str, str, float]) -> DataFrame:
        rows = [F.struct(F.lit(measure).alias("measure"), F.lit(p).alias("p"),
                         F.percentile_approx(F.col(col).cast("double"), p, accuracy).alias("value"))
                for measure, col, p in wanted]
        return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    doctors = thresholds(views.doctor_summary(star), ("doctor_ttm_calls", "ttm_calls", 0.25),
                         ("doctor_panel", "patient_panel_size", 0.5))
    return doctors.unionByName(
        thresholds(views.territory_kpi(star), ("territory_coverage_pct", "coverage_pct", 0.25),
                   ("territory_total_panel", "total_panel", 0.5)))


def approx_active_doctors(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct prescribing doctors per zone and month (mergeable sketches).

    Repeated rows do not change the count, so the fact may be raw: impossible rows are dropped here.
    """
    geo = views.doctor_geo(star).select("doctor_id", "zone_name")
    rx = drop_impossible(star.fact_prescriptions, FACT_MEASURES["fact_prescriptions"])
    rx = rx.filter(in_period(star.calendar.months())).select("doctor_id", "month_id")
    return rx.join(geo, "doctor_id").groupBy("zone_name", "month_id").agg(
        F.approx_count_distinct("doctor_id", rsd).alias("active_doctors"))


GROWTH_KPIS_SQL = view_sql("""
, r AS (SELECT region_id, ta_id, SUM(units_prescribed) FILTER (WHERE month_id BETWEEN 202401 AND 202412) AS tu,
               SUM(units_prescribed) FILTER (WHERE month_id BETWEEN 202301 AND 202312) AS pu
        FROM rx_enriched WHERE month_id BETWEEN 202301 AND 202412 GROUP BY 1, 2),
c AS (SELECT g.region_id, c.ta_id, SUM(c.competitor_units) FILTER (WHERE c.month_id BETWEEN 202401 AND 202412) AS tc,
             SUM(c.competitor_units) FILTER (WHERE c.month_id BETWEEN 202301 AND 202312) AS pc
      FROM c_comp c JOIN doctor_geo g ON g.doctor_id = c.doctor_id WHERE c.month_id BETWEEN 202301 AND 202412 GROUP BY 1, 2),
j AS (SELECT COALESCE(r.region_id, c.region_id) AS region_id, COALESCE(r.ta_id, c.ta_id) AS ta_id,
             CAST(COALESCE(tu, 0) AS BIGINT) AS ttm_units, CAST(COALESCE(pu, 0) AS BIGINT) AS py_units,
             CAST(COALESCE(tc, 0) AS BIGINT) AS ttm_comp, CAST(COALESCE(pc, 0) AS BIGINT) AS py_comp
      FROM r FULL JOIN c ON c.region_id = r.region_id AND c.ta_id = r.ta_id)
SELECT *, 100.0 * (ttm_units - py_units) / NULLIF(py_units, 0) AS unit_yoy_pct,
       ttm_units::DOUBLE / NULLIF(ttm_units + ttm_comp, 0) AS share_ttm,
       py_units::DOUBLE / NULLIF(py_units + py_comp, 0) AS share_py,
       (ttm_units::DOUBLE / NULLIF(ttm_units + ttm_comp, 0) - py_units::DOUBLE / NULLIF(py_units + py_comp, 0)) * 10000
         AS share_change_bps,
       ttm_comp::DOUBLE / NULLIF(ttm_units + ttm_comp, 0) AS competitor_pressure
FROM j""")

NINE_BOX_SQL = view_sql("""
, pi AS (SELECT doctor_id, patient_panel_size * (1 + 0.15 * CASE WHEN kol_flag THEN 1 ELSE 0 END)::DOUBLE AS raw
         FROM c_doctor),
pin AS (SELECT doctor_id, CASE WHEN MAX(raw) OVER () - MIN(raw) OVER () < 1e-12 THEN 0.5
                               ELSE (raw - MIN(raw) OVER ()) / (MAX(raw) OVER () - MIN(raw) OVER ()) END AS pidx FROM pi),
t AS (SELECT ntile(3) OVER (ORDER BY p.pidx DESC, k.doctor_id) AS pt, ntile(3) OVER (ORDER BY k.ttm_revenue DESC, k.doctor_id) AS vt
      FROM doctor_kpi k JOIN pin p ON p.doctor_id = k.doctor_id)
SELECT ['High', 'Medium', 'Low'][pt] AS potential_tier, ['High', 'Medium', 'Low'][vt] AS value_tier, COUNT(*) AS doctors
FROM t GROUP BY 1, 2""")

VALUE_DECILES_SQL = view_sql("""
SELECT region_id AS group_id, doctor_id, ttm_revenue AS value,
       CAST(ntile(10) OVER (PARTITION BY region_id ORDER BY ttm_revenue DESC, doctor_id) AS INTEGER) AS decile
FROM doctor_kpi""")

CALIBRATE_TO_TOTAL_SQL = view_sql("""
, pr AS (SELECT x.doctor_id, x.product_id, p.unit_price, CAST(SUM(x.units_prescribed) AS BIGINT) AS units
         FROM c_rx x JOIN dim_product p ON p.product_id = x.product_id
         WHERE x.month_id BETWEEN 202401 AND 202412 GROUP BY 1, 2, 3)
SELECT doctor_id, product_id, units, unit_price,
       units * (1450.0 * 1e7 / NULLIF((SELECT SUM(units * unit_price) FROM pr)::DOUBLE, 0)) AS scaled_units FROM pr""")


EFFICIENCY_KPIS_SQL = view_sql("""
, cd AS (SELECT doctor_id, SUM(calls_made) AS calls_made, MIN(month_id) FILTER (WHERE calls_made > 0) AS first_call
         FROM c_calls GROUP BY 1),
rd AS (SELECT doctor_id, MIN(month_id) AS first_rx, MAX(month_id) AS last_rx, SUM(units_prescribed) AS units
       FROM c_rx GROUP BY 1),
pd AS (SELECT g.region_id, cd.calls_made, cd.first_call, rd.first_rx, rd.last_rx, rd.units
       FROM doctor_geo g LEFT JOIN cd ON cd.doctor_id = g.doctor_id LEFT JOIN rd ON rd.doctor_id = g.doctor_id
       WHERE cd.calls_made IS NOT NULL OR rd.first_rx IS NOT NULL),
dr AS (SELECT region_id, COUNT(*) FILTER (WHERE first_call IS NOT NULL) AS called, SUM(calls_made) AS calls_made,
              COUNT(*) FILTER (WHERE first_call IS NOT NULL AND last_rx >= first_call) AS converted,
              SUM(units) AS units, COUNT(*) FILTER (WHERE first_rx > 202201) AS new_prescribers
       FROM pd GROUP BY 1),
sp AS (SELECT region_id, SUM(spend)::DOUBLE AS spend, SUM(leads) AS leads, SUM(conversions) AS conversions
       FROM c_spend GROUP BY 1)
SELECT COALESCE(dr.region_id, sp.region_id) AS region_id,
       dr.calls_made::DOUBLE / NULLIF(dr.called, 0) AS calls_per_covered_doctor,
       dr.converted::DOUBLE / NULLIF(dr.called, 0) AS call_conversion,
       sp.conversions::DOUBLE / NULLIF(sp.leads, 0) AS lead_conversion,
       (sp.conversions * 5000.0 - sp.spend) / NULLIF(sp.spend, 0) AS net_roi,
       sp.spend / NULLIF(dr.units, 0) AS spend_per_unit,
       sp.spend / NULLIF(dr.new_prescribers, 0) AS spend_per_new_prescriber
FROM dr FULL JOIN sp ON sp.region_id = dr.region_id""")

ALLOCATE_CALLS_SQL = view_sql("""
, pi AS (SELECT doctor_id, patient_panel_size * (1 + 0.15 * CASE WHEN kol_flag THEN 1 ELSE 0 END)::DOUBLE AS raw
         FROM c_doctor),
pin AS (SELECT doctor_id, CASE WHEN MAX(raw) OVER () - MIN(raw) OVER () < 1e-12 THEN 0.5
                               ELSE (raw - MIN(raw) OVER ()) / (MAX(raw) OVER () - MIN(raw) OVER ()) END AS pidx FROM pi),
d AS (SELECT dd.doctor_id, dd.territory_id, s.rep_id, s.monthly_call_target AS tgt, s.employment_status AS st,
             COALESCE(v.units, 0)::DOUBLE AS vol, pin.pidx
      FROM c_doctor dd JOIN dim_sales_rep s ON s.territory_id = dd.territory_id
      LEFT JOIN rx_ttm_doc v ON v.doctor_id = dd.doctor_id LEFT JOIN pin ON pin.doctor_id = dd.doctor_id),
z AS (SELECT *,
             CASE WHEN stddev_samp(vol) OVER w IS NULL OR stddev_samp(vol) OVER w < 1e-9 THEN 0.0
                  ELSE (vol - AVG(vol) OVER w) / stddev_samp(vol) OVER w END AS zv,
             CASE WHEN stddev_samp(pidx) OVER w IS NULL OR stddev_samp(pidx) OVER w < 1e-9 THEN 0.0
                  ELSE (pidx - AVG(pidx) OVER w) / stddev_samp(pidx) OVER w END AS zp
      FROM d WINDOW w AS (PARTITION BY rep_id)),
e AS (SELECT *, exp(0.72 * zv + 0.28 * zp) AS wt FROM z),
p AS (SELECT rep_id, doctor_id, st, tgt * wt / SUM(wt) OVER (PARTITION BY rep_id) AS base FROM e),
q AS (SELECT rep_id, doctor_id,
             least(greatest(CASE WHEN st = 'Vacant' THEN 0.0 WHEN st = 'On-Leave' THEN base / 2 ELSE base END, 0.0), 6.0)
               AS planned FROM p)
SELECT rep_id, doctor_id, planned, CAST(round_even(planned, 0) AS INTEGER) AS calls_planned
FROM q WHERE round_even(planned, 0) >= 1""")

SPEND_INTENSITY_SQL = view_sql("""
, grid AS (SELECT p.product_id, r.region_id, c.month_id FROM dim_product p, dim_region r, cal c),
s AS (SELECT product_id, region_id, month_id, SUM(spend) AS spend FROM c_spend GROUP BY 1, 2, 3),
g AS (SELECT grid.product_id, grid.region_id, grid.month_id, CAST(COALESCE(s.spend, 0) AS DECIMAL(24,2)) AS spend
      FROM grid LEFT JOIN s ON s.product_id = grid.product_id AND s.region_id = grid.region_id
      AND s.month_id = grid.month_id)
SELECT *, CASE WHEN MAX(spend) OVER () - MIN(spend) OVER () < 1e-12 THEN 0.5
               ELSE (spend - MIN(spend) OVER ())::DOUBLE / (MAX(spend) OVER () - MIN(spend) OVER ())::DOUBLE END
          AS intensity
FROM g""")

PHASE_BUDGET_SQL = view_sql("""
, budget(channel, budget) AS (VALUES ('Print & Conferences', 3915000000 * 0.34::DOUBLE), ('Field Samples', 3915000000 * 0.24::DOUBLE),
  ('Patient Programs', 3915000000 * 0.16::DOUBLE), ('KOL Engagement', 3915000000 * 0.14::DOUBLE), ('Digital & CME', 3915000000 * 0.12::DOUBLE))
, nc AS (SELECT channel, COUNT(*) AS n FROM dim_campaign GROUP BY 1),
ci AS (SELECT campaign_id, channel, (start_month_id // 100) * 12 + start_month_id % 100 - 1 AS si,
              (end_month_id // 100) * 12 + end_month_id % 100 - 1 AS ei FROM dim_campaign),
fl AS (SELECT ci.campaign_id, COALESCE(ca.budget, 0) / nc.n / (ci.ei - ci.si + 1) AS per_month,
              unnest(range(ci.si, ci.ei + 1)) AS idx
       FROM ci JOIN nc ON nc.channel = ci.channel LEFT JOIN budget ca ON ca.channel = ci.channel),
dn AS (SELECT t.region_id, COUNT(*) AS n FROM c_doctor d JOIN dim_territory t ON t.territory_id = d.territory_id GROUP BY 1),
wt AS (SELECT r.region_id, COALESCE(dn.n, 1)::DOUBLE AS w FROM dim_region r LEFT JOIN dn ON dn.region_id = r.region_id)
SELECT fl.campaign_id, wt.region_id, CAST((fl.idx // 12) * 100 + fl.idx % 12 + 1 AS INTEGER) AS month_id,
       fl.per_month * wt.w / (SELECT SUM(w) FROM wt) AS planned_spend
FROM fl, wt""")

REALLOCATE_CALLS_SQL = view_sql(opportunity.OPPORTUNITY_SCORE_SQL_CTE + """
, dr AS (SELECT s.rep_id, d.doctor_id, s.monthly_call_target AS tgt, o.priority_tier, ds.ttm_calls,
                CASE o.priority_tier WHEN 'P1' THEN 18.0 WHEN 'P2' THEN 9.0 WHEN 'P3' THEN 3.0 END AS cad
         FROM c_doctor d JOIN dim_sales_rep s ON s.territory_id = d.territory_id
         JOIN doctor_summary ds ON ds.doctor_id = d.doctor_id JOIN os o ON o.doctor_id = d.doctor_id)
SELECT rep_id, doctor_id, priority_tier, ttm_calls AS current_calls,
       SUM(ttm_calls) OVER (PARTITION BY rep_id) * cad / SUM(cad) OVER (PARTITION BY rep_id) AS new_calls,
       SUM(cad) OVER (PARTITION BY rep_id) / NULLIF(12 * tgt, 0) AS workload
FROM dr""")


def territory_workload(star: Star, cadence: dict[str, float] | None = None, months: int = 12) -> DataFrame:
    """Per rep's territory: calls a month the tier cadence requires against the rep's monthly target.

    ``required_monthly_calls`` = sum of the doctors' yearly cadences / 12; ``workload`` = that / target
    (NULL for a zero target); ``overloaded`` when above 1.
    """
    cadence = cadence or CADENCE
    plan = reallocate_calls(star, cadence)
    yearly = F.coalesce(*[F.when(F.col("priority_tier") == tier, F.lit(float(n))) for tier, n in cadence.items()])
    reps = star.dim_sales_rep.select("rep_id", "territory_id", "monthly_call_target")
    per_rep = plan.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("doctors"), F.count_if(F.col("priority_tier") == "P1").alias("p1_doctors"),
        F.sum("current_calls").cast("long").alias("ttm_calls"), F.max("workload").alias("workload"),
        (F.sum(yearly) / months).alias("required_monthly_calls"))
    out = per_rep.join(reps, "rep_id")
    return out.select(
        "territory_id", "rep_id", "doctors", "p1_doctors", "ttm_calls",
        "required_monthly_calls",
        F.col("monthly_call_target").cast("int").alias("monthly_call_target"), "workload",
        F.coalesce(F.col("workload") > 1, F.lit(False)).alias("overloaded"))


TERRITORY_WORKLOAD_SQL = view_sql(opportunity.OPPORTUNITY_SCORE_SQL_CTE + """
, dr AS (SELECT s.rep_id, s.territory_id, s.monthly_call_target AS tgt, o.priority_tier, ds.ttm_calls,
                CASE o.priority_tier WHEN 'P1' THEN 18.0 WHEN 'P2' THEN 9.0 WHEN 'P3' THEN 3.0 END AS cad
         FROM c_doctor d JOIN dim_sales_rep s ON s.territory_id = d.territory_id
         JOIN doctor_summary ds ON ds.doctor_id = d.doctor_id JOIN os o ON o.doctor_id = d.doctor_id)
SELECT territory_id, rep_id, COUNT(*) AS doctors, COUNT(*) FILTER (WHERE priority_tier = 'P1') AS p1_doctors,
       CAST(SUM(ttm_calls) AS BIGINT) AS ttm_calls,
       SUM(cad) / 12 AS required_monthly_calls,
       CAST(MAX(tgt) AS INTEGER) AS monthly_call_target, SUM(cad) / NULLIF(12 * MAX(tgt), 0) AS workload,
       COALESCE(SUM(cad) / NULLIF(12 * MAX(tgt), 0) > 1, FALSE) AS overloaded
FROM dr GROUP BY territory_id, rep_id""")

TERRITORY_PLAN_SQL = view_sql(opportunity.OPPORTUNITY_SCORE_SQL_CTE + """
, td AS (SELECT d.territory_id, COUNT(*) AS doctors, SUM(d.ttm_calls)::DOUBLE AS calls, COUNT(*) FILTER (WHERE o.priority_tier = 'P1') AS p1,
                SUM(w.white_space_value) AS value
         FROM doctor_summary d JOIN os o ON o.doctor_id = d.doctor_id JOIN dws w ON w.doctor_id = d.doctor_id GROUP BY 1),
tp AS (SELECT t.territory_id, t.region_id, s.rep_id, s.employment_status, COALESCE(td.doctors, 0) AS doctors,
              td.calls / td.doctors AS calls_per_doctor, COALESCE(td.p1, 0) AS p1_doctors, COALESCE(td.value, 0) / 1e7 AS white_space_cr
       FROM dim_territory t JOIN dim_region r ON r.region_id = t.region_id
       LEFT JOIN dim_sales_rep s ON s.territory_id = t.territory_id LEFT JOIN td ON td.territory_id = t.territory_id),
tc AS (SELECT quantile_cont(white_space_cr, 0.5) AS middle, quantile_cont(calls_per_doctor, 0.25) AS few,
              quantile_cont(calls_per_doctor, 0.75) AS many FROM tp WHERE doctors > 0)
SELECT territory_id, region_id, rep_id, doctors, calls_per_doctor, p1_doctors, white_space_cr,
       CASE WHEN rep_id IS NULL OR employment_status = 'Vacant' THEN 'Deploy'
            WHEN white_space_cr > middle AND calls_per_doctor < few THEN 'Reinforce'
            WHEN white_space_cr < middle AND calls_per_doctor > many THEN 'Trim' ELSE 'Keep' END AS action
FROM tp, tc""")

VALUE_DECILES_BY_TA_SQL = view_sql("""
, m AS (SELECT ta_id AS group_id, doctor_id, CAST(SUM(revenue) AS DECIMAL(24,2)) AS value
        FROM rx_enriched WHERE month_id BETWEEN 202401 AND 202412 GROUP BY 1, 2)
SELECT group_id, doctor_id, value,
       CAST(ntile(10) OVER (PARTITION BY group_id ORDER BY value DESC, doctor_id) AS INTEGER) AS decile
FROM m""")
