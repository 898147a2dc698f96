"""Entry points that start from a folder of raw extracts.

Every report reads the raw tables, cleans them and runs its operator, all in
one lazy plan, so Spark prunes each scan to the columns and months the report
uses. A team that runs many reports in a row can instead run ``clean_tables``
once and point ``load_clean_star`` at its output with ``cleaned=True``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from fieldkpi.operators.clean import clean_star
from fieldkpi.settings import DEFAULT_CALENDAR, Calendar
from fieldkpi.sources.schemas import FACT_GRAINS
from fieldkpi.sources.tables import Star, ensure_checkpoint_dir, read_star, table_path, write_tables


def load_clean_star(spark: SparkSession, data_dir: str, *, calendar: Calendar = DEFAULT_CALENDAR,
                    fmt: str = "parquet", cleaned: bool = False) -> Star:
    """The cleaned star of a folder: cleaned on the fly from raw extracts, or read as already cleaned."""
    if cleaned:
        return read_star(spark, data_dir, fmt=fmt, calendar=calendar, cleaned=True)
    return clean_star(read_star(spark, data_dir, fmt=fmt, calendar=calendar))


def materialized_clean_star(spark: SparkSession, data_dir: str, *, calendar: Calendar = DEFAULT_CALENDAR,
                            fmt: str = "parquet") -> Star:
    """The cleaned star with its facts and doctors written once as Parquet in the checkpoint folder.

    Jobs that derive many outputs from the same cleaned tables use this, so the
    raw facts are scanned and de-duplicated once rather than once per output. Each
    output then reads only its own columns, and facts are sorted by month within
    each file, so a month range skips the row groups outside it.
    """
    star = clean_star(read_star(spark, data_dir, fmt=fmt, calendar=calendar))
    folder = f"{ensure_checkpoint_dir(spark)}/clean-{uuid.uuid4().hex}"
    cleaned = {name: getattr(star, name).sortWithinPartitions("month_id") for name in FACT_GRAINS}
    cleaned["dim_doctor"] = star.dim_doctor
    write_tables(cleaned, folder)
    return star.with_tables(**{name: spark.read.parquet(table_path(folder, name)) for name in cleaned})
