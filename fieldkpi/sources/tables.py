"""Reading and writing the star tables, and durable lineage cuts.

Tables live as one Parquet (or header CSV) dataset per table name under a
folder. ``Star`` bundles the twelve tables with the reporting calendar so that
operators take one argument and stay pure DataFrame-in, DataFrame-out.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fieldkpi.settings import DEFAULT_CALENDAR, Calendar
from fieldkpi.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, TABLES


@dataclass(frozen=True)
class Star:
    """The star schema as lazy DataFrames, raw or cleaned, plus its calendar."""

    dim_therapeutic_area: DataFrame
    dim_product: DataFrame
    dim_campaign: DataFrame
    dim_region: DataFrame
    dim_territory: DataFrame
    dim_sales_rep: DataFrame
    dim_hospital: DataFrame
    dim_doctor: DataFrame
    fact_prescriptions: DataFrame
    fact_competitor_rx: DataFrame
    fact_sales_calls: DataFrame
    fact_marketing_spend: DataFrame
    calendar: Calendar = DEFAULT_CALENDAR

    @property
    def spark(self) -> SparkSession:
        return self.fact_prescriptions.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name in TABLES}

    def with_tables(self, **tables: DataFrame) -> "Star":
        return replace(self, **tables)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    suffix = ".parquet" if fmt == "parquet" else ""
    return f"{folder.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", cleaned: bool = False) -> DataFrame:
    """Read one table with its declared schema (parquet, or CSV with a header); raw unless ``cleaned``."""
    schema = (CLEAN_SCHEMAS if cleaned else RAW_SCHEMAS)[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(folder, name, fmt))
    if fmt == "csv":
        # Header CSV is read as text and coerced column by column, so '1403.0' in an
        # integer column or 't' in a flag becomes a value instead of a dropped field.
        from fieldkpi.operators.clean import enforce_types
        text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
        raw = spark.read.schema(text).option("header", True).csv(table_path(folder, name, fmt))
        return enforce_types(raw, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_star(spark: SparkSession, folder: str, fmt: str = "parquet",
              calendar: Calendar = DEFAULT_CALENDAR, cleaned: bool = False) -> Star:
    """All twelve tables of a folder as a ``Star`` (raw extracts, or tables written by cleaning)."""
    return Star(**{name: read_table(spark, folder, name, fmt, cleaned) for name in TABLES}, calendar=calendar)


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Write each table as ``<folder>/<name>``; columns keep their order.

    By default an existing table is an error; replacing output sets belongs to
    ``fieldkpi.sources.snapshots``, which never deletes.
    """
    for name, df in tables.items():
        writer = df.write.mode(mode)
        if fmt == "parquet":
            writer.parquet(table_path(folder, name, fmt))
        elif fmt == "csv":
            # Keep microseconds and the offset, so load times survive the round trip exactly.
            (writer.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
             .csv(table_path(folder, name, fmt)))
        else:
            raise ValueError(f"unsupported format {fmt!r}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    used as it is. Only a local-mode session without one gets a private
    temporary folder, because there the driver and executors share a disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldkpi-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder and cut its lineage.

    Used where a plan computes something non-deterministic (such as the range
    partition a row landed in) that two branches of a later plan must agree on;
    a reliable checkpoint keeps them consistent even when executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
