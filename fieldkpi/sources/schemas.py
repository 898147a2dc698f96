"""Explicit schemas of the raw star tables, their fact grains and their measures.

Raw extracts are read with these schemas instead of inferring types, so a
changed extract fails loudly at the scan instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY_10 = DecimalType(10, 2)
MONEY_14 = DecimalType(14, 2)

RAW_SCHEMAS: dict[str, StructType] = {
    "dim_therapeutic_area": _schema(
        ("ta_id", LongType()), ("ta_name", StringType()), ("seasonality_profile", StringType())
    ),
    "dim_product": _schema(
        ("product_id", LongType()), ("ta_id", LongType()), ("brand_name", StringType()),
        ("molecule", StringType()), ("dosage_form", StringType()), ("unit_price", MONEY_10),
        ("cost_per_unit", MONEY_10), ("launch_date", DateType()), ("lifecycle_stage", StringType()),
    ),
    "dim_campaign": _schema(
        ("campaign_id", LongType()), ("product_id", LongType()), ("campaign_name", StringType()),
        ("channel", StringType()), ("objective", StringType()), ("start_month_id", IntegerType()),
        ("end_month_id", IntegerType()),
    ),
    "dim_region": _schema(
        ("region_id", LongType()), ("zone_id", LongType()), ("zone_name", StringType()),
        ("region_name", StringType()), ("state", StringType()), ("rm_id", LongType()),
    ),
    "dim_territory": _schema(
        ("territory_id", LongType()), ("region_id", LongType()), ("rep_id", LongType()),
        ("territory_name", StringType()), ("city", StringType()), ("urbanicity_tier", StringType()),
    ),
    "dim_sales_rep": _schema(
        ("rep_id", LongType()), ("region_id", LongType()), ("rm_id", LongType()),
        ("territory_id", LongType()), ("rep_name", StringType()), ("experience_years", ShortType()),
        ("joining_date", DateType()), ("monthly_call_target", ShortType()),
        ("employment_status", StringType()),
    ),
    "dim_hospital": _schema(
        ("hospital_id", LongType()), ("territory_id", LongType()), ("hospital_name", StringType()),
        ("hospital_type", StringType()), ("bed_count", IntegerType()),
        ("annual_patient_volume", IntegerType()), ("established_year", ShortType()),
    ),
    "dim_doctor": _schema(
        ("doctor_id", LongType()), ("hospital_id", StringType()), ("territory_id", LongType()),
        ("doctor_name", StringType()), ("specialty", StringType()), ("years_in_practice", ShortType()),
        ("patient_panel_size", IntegerType()), ("kol_flag", BooleanType()),
    ),
    "fact_prescriptions": _schema(
        ("doctor_id", LongType()), ("product_id", LongType()), ("month_id", IntegerType()),
        ("units_prescribed", IntegerType()), ("revenue", MONEY_14), ("new_patient_count", IntegerType()),
        ("extracted_at", TimestampType()),
    ),
    "fact_competitor_rx": _schema(
        ("doctor_id", LongType()), ("ta_id", LongType()), ("month_id", IntegerType()),
        ("competitor_units", IntegerType()), ("extracted_at", TimestampType()),
    ),
    "fact_sales_calls": _schema(
        ("rep_id", LongType()), ("doctor_id", LongType()), ("month_id", IntegerType()),
        ("calls_planned", ShortType()), ("calls_made", ShortType()), ("samples_dropped", ShortType()),
        ("extracted_at", TimestampType()),
    ),
    "fact_marketing_spend": _schema(
        ("campaign_id", LongType()), ("product_id", LongType()), ("region_id", LongType()),
        ("month_id", IntegerType()), ("spend", MONEY_14), ("leads", IntegerType()),
        ("conversions", IntegerType()), ("extracted_at", TimestampType()),
    ),
}

DIMENSIONS = (
    "dim_therapeutic_area", "dim_product", "dim_campaign", "dim_region",
    "dim_territory", "dim_sales_rep", "dim_hospital", "dim_doctor",
)
FACTS = ("fact_prescriptions", "fact_competitor_rx", "fact_sales_calls", "fact_marketing_spend")
TABLES = DIMENSIONS + FACTS

# The grain of each fact: one row per combination of these keys once cleaned.
FACT_GRAINS: dict[str, tuple[str, str, str]] = {
    "fact_prescriptions": ("doctor_id", "product_id", "month_id"),
    "fact_competitor_rx": ("doctor_id", "ta_id", "month_id"),
    "fact_sales_calls": ("rep_id", "doctor_id", "month_id"),
    "fact_marketing_spend": ("campaign_id", "region_id", "month_id"),
}

# Measures that must be present and non-negative for a fact row to be kept.
FACT_MEASURES: dict[str, tuple[str, ...]] = {
    "fact_prescriptions": ("units_prescribed", "revenue", "new_patient_count"),
    "fact_competitor_rx": ("competitor_units",),
    "fact_sales_calls": ("calls_planned", "calls_made", "samples_dropped"),
    "fact_marketing_spend": ("spend", "leads", "conversions"),
}

# Serial key each published fact gains, numbered in grain order.
FACT_KEYS: dict[str, str] = {
    "fact_prescriptions": "rx_id",
    "fact_competitor_rx": "comp_rx_id",
    "fact_sales_calls": "call_id",
    "fact_marketing_spend": "spend_id",
}


# Schemas of the cleaned tables: as raw, except the doctor's hospital key, parsed to an integer.
CLEAN_SCHEMAS: dict[str, StructType] = {
    **RAW_SCHEMAS,
    "dim_doctor": StructType([StructField(f.name, LongType() if f.name == "hospital_id" else f.dataType, True)
                              for f in RAW_SCHEMAS["dim_doctor"].fields]),
}
