"""Call plans against exact fractions, segments from a caller, and hand-computed ratios and arrivals; all rows are made up."""

import datetime as dt
import random
from fractions import Fraction

import pytest

from fieldkpi.operators import analysis, arrivals, planning, routines
from fieldkpi.sources.schemas import RAW_SCHEMAS
from fieldkpi.settings import BUDGET_SHARES
from tests.builders import catalogue, geography, money, rx, star_of


def by_hand(total, cadences, cap):
    open_doctors, quota, rest = dict(cadences), {}, Fraction(total)
    while open_doctors:
        factor = rest / sum(open_doctors.values())
        full = [d for d, c in open_doctors.items() if factor * c > cap]
        if not full:
            quota |= {d: factor * c for d, c in open_doctors.items()}
            break
        for d in full:
            quota[d], rest = Fraction(cap), rest - cap
            del open_doctors[d]
    calls = {d: int(q) for d, q in quota.items()}
    for d in sorted(quota, key=lambda d: (calls[d] - quota[d], d))[:total - sum(calls.values())]:
        calls[d] += 1
    return calls


def test_calls_are_dealt_out_in_full(spark):
    draw = random.Random(1)
    reps = {r: {100 * r + k: draw.choice([18, 9, 3]) for k in range(draw.randrange(1, 30))} for r in range(60)}
    totals = {r: min(draw.randrange(150), 6 * len(doctors)) for r, doctors in reps.items()}
    rows = [(r, d, c, totals[r]) for r, doctors in reps.items() for d, c in doctors.items()]
    found = planning.share_out_calls(spark.createDataFrame(rows, "rep_id bigint, doctor_id bigint, cadence bigint, total bigint"), 6).collect()
    expected = {(r, d): n for r, doctors in reps.items() for d, n in by_hand(totals[r], doctors, 6).items()}
    assert {(x["rep_id"], x["doctor_id"]): x["calls_planned"] for x in found} == expected


def test_ratios_are_rounded_once(spark):
    star = star_of(spark, **geography(1), **catalogue(), fact_prescriptions=[rx(1, 202201, 1, "4999999.99")])
    assert routines.data_summary(star).first()["revenue_cr"] == 0
    star = star_of(spark, **geography(1), **catalogue(), fact_prescriptions=[rx(1, 202201, 1, "49999.99"), rx(1, 202202, 1, "50000.00"), rx(1, 202203, 1, "50000.00")])
    assert [r["rev_cr_ma3"] for r in analysis.portfolio_momentum(star).collect()][2] == 0.0


def test_a_channel_without_budget_gets_nothing(spark):
    campaigns = [(1, 11, "A", "Digital & CME", "x", 202401, 202402), (2, 11, "B", "Unplanned", "x", 202401, 202401)]
    star = star_of(spark, **geography(2), **catalogue(), dim_campaign=campaigns)
    found = planning.phase_budget(star, {"Digital & CME": 100.0}).collect()
    assert sorted((r["campaign_id"], r["month_id"], r["planned_spend"]) for r in found) == [(1, 202401, 50.0), (1, 202402, 50.0), (2, 202401, 0.0)]
    assert sum(BUDGET_SHARES.values()) == pytest.approx(1)


def test_rejected_rows_keep_their_number_and_columns(spark):
    early, late = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    good, restated = (1, 11, 202401, 5, money(5), 0, early), (1, 11, 202401, 6, money(6), 0, late)
    missing, negative = (2, 11, 202401, 1, None, -1, early), (2, 11, 202401, -1, money(1), 0, early)
    fact = spark.createDataFrame([good] * 3 + [restated] * 2 + [missing] * 2 + [negative], RAW_SCHEMAS["fact_prescriptions"])
    found = sorted((r["reason"], tuple(r)[:-1]) for r in arrivals.rejected_rows(fact, "fact_prescriptions").collect())
    assert found == sorted([("missing", missing)] * 2 + [("negative", negative)] + [("repeat", good)] * 2 + [("repeat", restated), ("restated", restated)])
