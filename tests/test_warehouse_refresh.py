"""The refreshed warehouse equals cleaning in one go; keys last, and readers never see half a refresh. All rows are made up."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldkpi.operators import views
from fieldkpi.sources.schemas import CLEAN_SCHEMAS, FACT_GRAINS, FACT_KEYS, RAW_SCHEMAS, TABLES
from fieldkpi.sources.tables import table_path
from fieldkpi.streaming import warehouse_refresh as wr
from tests.builders import catalogue, geography, money, star_of

RX = "doctor_id bigint, product_id bigint, month_id int, units_prescribed int, revenue decimal(14,2), new_patient_count int, extracted_at timestamp"


def load(day):
    return dt.datetime(2024, 12, day)


def test_refreshes_equal_cleaning_and_resume_after_a_stop(spark, scratch_dir, monkeypatch):
    dims = {**geography(3), **catalogue()}
    first = {"fact_prescriptions": [(1, 11, 202411, 5, money(50), 0, load(3)), (2, 11, 202410, 4, money(40), 0, load(3)),
                                    (2, 11, 202411, -1, money(1), 0, load(3))],
             "fact_sales_calls": [(500, 1, 202411, 2, 2, 0, load(3))]}
    # A better load of a known grain, a restatement, a repeated row and a row that comes late for its month.
    second = {"fact_prescriptions": [(1, 11, 202411, 6, money(60), 0, load(2)), (2, 11, 202410, 9, money(90), 0, load(9)),
                                     (3, 11, 202401, 7, money(70), 0, load(9)), (3, 11, 202401, 7, money(70), 0, load(9))],
              "fact_marketing_spend": [(1, 11, 1, 202411, money(10), 3, 1, load(9))]}
    source, root, arrivals, progress = (f"{scratch_dir}/{x}" for x in ("dims", "warehouse", "arrivals", "progress"))
    for table in TABLES:
        if table.startswith("dim_"):
            spark.createDataFrame(dims.get(table, []), RAW_SCHEMAS[table]).write.parquet(table_path(source, table))
    wr.create_warehouse(spark, source, root, "live_test")
    assert {r["row_count"] for r in wr.fact_totals(wr.refreshed_tables(spark, root)).collect()} == {0}

    def arrive(rows):
        for table in FACT_GRAINS:
            spark.createDataFrame(rows.get(table, []), RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(table_path(arrivals, table))

    def facts():
        return {t: sorted(tuple(r) for r in df.collect()) for t, df in wr.refreshed_tables(spark, root).items() if t in FACT_GRAINS}

    arrive(first)
    wr.start_refresh(spark, arrivals, root, progress).awaitTermination()
    before = facts()
    assert [len(before[t]) for t in FACT_GRAINS] == [2, 0, 1, 0]

    arrive(second)
    with monkeypatch.context() as stopped:
        stopped.setattr(wr, "commit_snapshot", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped before the commit")))
        with pytest.raises(Exception, match="stopped before the commit"):
            wr.start_refresh(spark, arrivals, root, progress).awaitTermination()
    assert facts() == before and spark.sql("SELECT SUM(ttm_units) FROM live_test.doctor_kpi").first()[0] == 9
    wr.start_refresh(spark, arrivals, root, progress).awaitTermination()

    star = star_of(spark, **dims, **{t: first.get(t, []) + second.get(t, []) for t in FACT_GRAINS})
    after = facts()
    for table, grain in FACT_GRAINS.items():
        columns = [FACT_KEYS[table], *CLEAN_SCHEMAS[table].names]
        assert sorted(r[1:] for r in after[table]) == sorted(tuple(r) for r in getattr(star, table).collect())
        keys = {tuple(dict(zip(columns, r))[c] for c in grain): r[0] for r in after[table]}
        assert len(set(keys.values())) == len(keys)
        assert all(keys[tuple(dict(zip(columns, r))[c] for c in grain)] == r[0] for r in before[table])

    other = spark.newSession()
    for name, build in (("doctor_kpi", views.doctor_kpi), ("rx_enriched", views.rx_enriched), ("marketing_roi", views.marketing_roi)):
        assert sorted(map(str, other.table(f"live_test.{name}").collect())) == sorted(map(str, build(star).collect()))
    assert other.table("live_test.fact_prescriptions").agg(F.sum("units_prescribed")).first()[0] == 6 + 4 + 7


def test_merged_rows_are_written_without_another_shuffle_and_new_keys_follow_on(spark):
    known = spark.createDataFrame([(7, 2, 11, 202411, 5, money(50), 0, load(3))], f"rx_id bigint, {RX}")
    arrived = spark.createDataFrame([(1, 11, 202412, 1, money(10), 0, load(4)), (3, 11, 202411, 2, money(20), 0, load(4)), (None, 11, None, 3, money(30), 0, load(4)),
                                     (2, 11, 202411, 9, money(90), 0, load(2)), (1, 11, 202412, 8, money(80), 0, load(5))], RX)
    merged, last = wr._merged(known, arrived, "fact_prescriptions", 7)
    rows = {r["rx_id"]: (r["doctor_id"], r["month_id"], r["units_prescribed"]) for r in merged.collect()}
    assert last == 10 and rows == {7: (2, 202411, 9), 8: (None, None, 3), 9: (3, 202411, 2), 10: (1, 202412, 1)}
    assert "partitioning(" not in merged._jdf.queryExecution().executedPlan().toString()


def test_extracts_are_found_under_any_file_name(spark, scratch_dir):
    row = (1, 11, 202411, 5, money(50), 0, load(3))
    folder = table_path(f"{scratch_dir}/odd names", "fact_prescriptions")
    spark.createDataFrame([row], RX).coalesce(1).write.parquet(folder)
    written = next(Path(folder).glob("*.parquet"))
    for name in ("load 1%20.parquet", "load [2].parquet", "load {3}*.parquet"):
        (Path(folder) / name).write_bytes(written.read_bytes())
    files = [r[0] for r in spark.read.schema(RX).parquet(folder).select("_metadata.file_path").collect()]
    assert wr._arrived(spark, f"{scratch_dir}/odd names", "fact_prescriptions", files).collect() == [row] * 4
