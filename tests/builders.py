"""Small hand-built stars for edge-case tests; every name and figure is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fieldkpi.operators.clean import clean_star
from fieldkpi.sources.schemas import RAW_SCHEMAS, TABLES
from fieldkpi.sources.tables import Star

T0 = dt.datetime(2025, 1, 5, 10, 0, 0)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def star_of(spark, clean: bool = True, **rows) -> Star:
    frames = {name: spark.createDataFrame(rows.get(name, []), RAW_SCHEMAS[name]) for name in TABLES}
    raw = Star(**frames)
    return clean_star(raw) if clean else raw


def geography(n_doctors: int, panel=None, territory: int = 10):
    """One region, one territory, one active rep and ``n_doctors`` doctors."""
    region = [(1, 1, "Northern Plains", "Region A", "State A", 100)]
    terr = [(territory, 1, 500, "T1", "City", "Metro")]
    reps = [(500, 1, 100, territory, "Rep A", 5, dt.date(2020, 1, 1), 100, "Active")]
    docs = [(d, None, territory, f"Dr {d}", "Physician", 10, (panel or {}).get(d, 100), False)
            for d in range(1, n_doctors + 1)]
    return {"dim_region": region, "dim_territory": terr, "dim_sales_rep": reps, "dim_doctor": docs}


def catalogue():
    ta = [(1, "Cardiometabolic", "Flat")]
    products = [(11, 1, "Brand A", "Mol A", "Tablet", money(10), money(4), dt.date(2015, 1, 1), "Mature")]
    return {"dim_therapeutic_area": ta, "dim_product": products}


def rx(doctor, month, units, revenue, product=11, new=0, at=T0):
    return (doctor, product, month, units, money(revenue), new, at)
