"""Reading and writing the star: a CSV round trip gives the same reports as Parquet."""

import os

from fieldkpi.operators import views
from fieldkpi.operators.clean import declared_columns
from fieldkpi.plans.star import load_clean_star
from fieldkpi.sources.tables import read_star, write_tables
from tests.support import sf_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_matches_parquet(spark, scratch_dir):
    raw = read_star(spark, sf_dir("sf0.001"))
    folder = os.path.join(scratch_dir, "csv")
    write_tables(declared_columns(raw), folder, fmt="csv")
    from_csv = load_clean_star(spark, folder, fmt="csv")
    from_parquet = load_clean_star(spark, sf_dir("sf0.001"))
    assert _same(from_csv.fact_prescriptions, from_parquet.fact_prescriptions)
    assert _same(from_csv.dim_doctor, from_parquet.dim_doctor)
    assert _same(views.doctor_kpi(from_csv), views.doctor_kpi(from_parquet))


def test_command_line_runs_a_report_and_signals_failed_checks(spark, scratch_dir, capsys):
    from fieldkpi.__main__ import main
    assert main(["report", "data_summary", sf_dir("sf0.001")]) == 0
    assert "rx_rows" in capsys.readouterr().out
    code = main(["validate", sf_dir("sf0.001"), "--root", os.path.join(scratch_dir, "out")])
    from fieldkpi.plans import jobs
    report = jobs.validate_tables(spark, sf_dir("sf0.001"), os.path.join(scratch_dir, "again"))
    all_passed = report.filter("check_name = 'all'").first().passed
    assert code == (0 if all_passed else 1)
