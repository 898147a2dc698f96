"""The dashboard page's slicers and the monthly planning run. All rows are made up."""

import pytest

from fieldkpi.operators import measures, planning
from fieldkpi.plans import jobs
from fieldkpi.sources.schemas import RAW_SCHEMAS, TABLES
from fieldkpi.sources.tables import table_path
from tests.builders import T0, catalogue, geography, money, rx, star_of


def page_star(spark):
    """One region with two doctors, two therapeutic areas and a row of every fact in two months."""
    cat = catalogue()
    cat["dim_therapeutic_area"].append((2, "Respiratory", "Flat"))
    cat["dim_product"].append((12, 2, "Brand B", "Mol B", "Tablet", money(10), money(4), cat["dim_product"][0][7], "Growth"))
    return star_of(spark, **geography(2), **cat,
                   fact_prescriptions=[rx(1, 202401, 6, 60), rx(1, 202401, 3, 30, product=12), rx(2, 202402, 5, 50, product=12)],
                   fact_competitor_rx=[(1, 2, 202401, 9, T0), (1, 1, 202401, 100, T0), (2, 2, 202312, 50, T0)],
                   fact_sales_calls=[(500, 1, 202401, 4, 2, 0, T0), (500, 2, 202402, 4, 4, 0, T0)],
                   fact_marketing_spend=[(1, 12, 1, 202401, money(1000), 5, 2, T0), (2, 11, 1, 202401, money(500), 5, 1, T0)])


def test_each_slicer_filters_the_facts_it_reaches(spark):
    star = page_star(spark)
    (page,) = measures.dashboard_measures(star).collect()
    assert (page.revenue, page.units, page.competitor_units, page.calls_made, page.spend, page.conversions) == (money(80), 8, 9, 6, money(1000), 2)
    assert (page.share, page.rx_per_call, page.roi) == (8 / 17, 8 / 6, 10)
    months = measures.dashboard_measures(star, by=["month_id"], where=["product_id = 11"]).orderBy("month_id").collect()
    assert [(m.month_id, m.units, m.competitor_units, m.calls_made, m.spend) for m in months] == [
        (202312, 0, 50, 0, money(0)), (202401, 6, 109, 2, money(500)), (202402, 0, 0, 4, money(0))]
    with pytest.raises(ValueError, match="bed_count"):
        measures.dashboard_measures(star, where=["month_id = 202401", "bed_count > 5"])
    with pytest.raises(ValueError, match="revenue"):
        measures.dashboard_measures(star, where=["revenue > 5"])
    with pytest.raises(ValueError, match="product_id"):
        measures.dashboard_measures(star, by=["product_id"])


def test_field_measures_of_one_month(spark):
    (r,) = measures.field_measures(page_star(spark), where="month_id = 202401").collect()
    assert (r.calls_made, r.units, r.doctors, r.doctors_covered, r.coverage, r.revenue_per_rep) == (2, 9, 2, 1, 0.5, 90)


def plan_rows():
    """Five territories: one without a rep, a vacant one, one without doctors and two staffed ones."""
    rows = {**geography(0), **catalogue()}
    rows["dim_territory"] = [(t, 1, None, f"T{t}", "City", "Metro") for t in range(1, 6)]
    rep = rows["dim_sales_rep"][0]
    rows["dim_sales_rep"] = [(500 + t, 1, 100, t, f"Rep {t}", 5, rep[6], 10, status) for t, status in
                             ((2, "Vacant"), (3, "Active"), (4, "Active"), (5, "Active"))]
    # Territory 3 has large panels, few calls and few prescriptions, territory 4 the reverse.
    rows["dim_doctor"] = [(d, str(d % 5), t, f"Dr {d}", "Physician", 10, panel, False) for d, t, panel in
                          ((1, 1, 100), (2, 2, 100), (3, 3, 900), (4, 3, 900), (5, 4, 10), (6, 4, 10))]
    rows["dim_hospital"] = [(h, 1, f"Hospital {h}", "Private", 10, 100, 1990) for h in range(1, 7)]
    rows["fact_prescriptions"] = [rx(d, 202401, 20, 200 + d) for d in range(1, 7)]
    rows["fact_sales_calls"] = [(500, d, 202401, 9, n, 0, T0) for d, n in ((1, 3), (2, 3), (3, 1), (4, 1), (5, 8), (6, 8))]
    return rows


def test_territories_get_a_rep_or_calls_where_they_are_missing(spark):
    found = {r.territory_id: r for r in planning.territory_plan(star_of(spark, **plan_rows())).collect()}
    assert {t: r.action for t, r in found.items()} == {1: "Deploy", 2: "Deploy", 3: "Reinforce", 4: "Trim", 5: "Keep"}
    assert (found[5].doctors, found[5].calls_per_doctor, found[5].white_space_cr) == (0, None, 0)
    assert (found[3].doctors, found[3].calls_per_doctor, found[4].calls_per_doctor) == (2, 1, 8)


def test_plans_are_replaced_together(spark, scratch_dir, monkeypatch):
    rows = plan_rows()
    for table in TABLES:
        spark.createDataFrame(rows.get(table, []), RAW_SCHEMAS[table]).write.parquet(table_path(f"{scratch_dir}/in", table))
    counts = {(r["table_name"], r["class"]): r["row_count"] for r in jobs.publish_plan(spark, f"{scratch_dir}/in", scratch_dir).collect()}
    assert sum(n for (table, _), n in counts.items() if table == "doctor_segments") == 6
    assert [counts["hospital_segments", tier] for tier in planning.HOSPITAL_TIERS] == [2, 2, 1, 1]
    assert counts["territory_plan", "Deploy"] == 2

    def plan():
        return {name: sorted(map(str, df.collect())) for name, df in jobs.published_plan(spark, scratch_dir).items()}

    before = plan()
    # Doctors 1 and 6 belong to hospital 1, and hospitals 5 and 6 have no doctors.
    assert before["hospital_segments"][0] == "Row(hospital_id=1, value=Decimal('407.00'), tier='Platinum')"
    with monkeypatch.context() as stopped:
        stopped.setattr(planning, "doctor_call_plan", lambda *a, **k: spark.range(1).selectExpr("raise_error('stopped midway') AS x"))
        with pytest.raises(Exception, match="stopped midway"):
            jobs.publish_plan(spark, f"{scratch_dir}/in", scratch_dir)
    assert plan() == before
    jobs.publish_plan(spark, f"{scratch_dir}/in", scratch_dir)
    after = plan()
    assert all(after[t] == before[t] for t in before if t != "doctor_segments")
