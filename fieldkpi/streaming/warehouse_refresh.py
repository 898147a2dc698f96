"""Daily refresh of the published warehouse from extracts of all four facts.

One stream reads the four folders of arriving extracts. Each of its batches is applied to all facts and
becomes visible in one step:

* A fact is kept in parts, one for each month. A batch rewrites only the months its rows belong to, however late
  they are, and leaves the other parts as they are.
* A grain keeps its first load, as in cleaning, so the result doesn't depend on how rows are dealt to batches. It also keeps
  its key; new grains continue the numbering.
* The KPI views are computed from the new parts.
* A manifest lists the parts in force. One commit row makes it the newest, and with it everything above.

A run stopped before the commit leaves parts that no manifest names. The stream then repeats the batch, and a batch that a
manifest already holds is passed over. Old parts stay until an operator prunes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from fieldkpi.functions.calendar import build_calendar
from fieldkpi.operators.clean import clean_doctors, drop_impossible
from fieldkpi.plans.jobs import RX_ENRICHED_VIEW, VIEW_BUILDERS
from fieldkpi.settings import DEFAULT_CALENDAR
from fieldkpi.sources.schemas import CLEAN_SCHEMAS, DIMENSIONS, FACT_GRAINS, FACT_KEYS, FACT_MEASURES, RAW_SCHEMAS
from fieldkpi.sources.snapshots import commit_snapshot, latest_snapshot, new_snapshot_id
from fieldkpi.sources.tables import Star, durable, read_table, table_path

DATASET = "refreshed"
MANIFEST_SCHEMA = "table_name string, month_id int, part string, last_key bigint, progress string, batch bigint"
# The measure that each fact's summary adds up.
TOTALS = {"fact_prescriptions": "units_prescribed", "fact_competitor_rx": "competitor_units", "fact_sales_calls": "calls_made",
          "fact_marketing_spend": "spend"}


def _folder(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/{DATASET}/{kind}"


def _manifest(spark: SparkSession, root: str) -> list:
    """The parts in force: one row for each dimension and for each month of a fact."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{_folder(root, 'manifest')}/refresh={latest_snapshot(spark, root, DATASET)}").collect()


def _read(spark: SparkSession, root: str, manifest: list, table: str, months: set[int] | None = None) -> DataFrame:
    key = [StructField(FACT_KEYS[table], LongType())] if table in FACT_KEYS else []
    schema = StructType([*key, *CLEAN_SCHEMAS[table].fields])
    parts = [r["part"] for r in manifest if r["table_name"] == table and (months is None or r["month_id"] in months)]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{_folder(root, 'parts')}/{table}/part={p}" for p in parts])


def refreshed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All published dimensions and keyed facts as of the same, newest refresh."""
    manifest = _manifest(spark, root)
    return {table: _read(spark, root, manifest, table) for table in (*DIMENSIONS, *FACT_GRAINS)}


def _publish(spark: SparkSession, root: str, refresh: str, manifest: list[tuple]) -> None:
    """Compute the KPI views from the manifest's parts, then make both the newest."""
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{_folder(root, 'manifest')}/refresh={refresh}")
    rows = [dict(zip(("table_name", "month_id", "part"), r)) for r in manifest]
    star = Star(**{t: _read(spark, root, rows, t).drop(FACT_KEYS.get(t, "")) for t in (*DIMENSIONS, *FACT_GRAINS)}, calendar=DEFAULT_CALENDAR)
    for view, build in VIEW_BUILDERS.items():
        if view != "rx_enriched":
            build(star).write.parquet(f"{_folder(root, 'kpis')}/{view}/refresh={refresh}")
    commit_snapshot(spark, root, DATASET, refresh, ["manifest", "parts", "kpis"])


def create_warehouse(spark: SparkSession, dimensions: str, root: str, database: str = "fieldkpi_live") -> None:
    """Publish the dimensions of a folder and four empty facts, and name views for them and for the KPIs in ``database``.

    The views look up the newest refresh whenever they are queried, so every later session can read them by
    name and none has to be replaced. All views in one query show the same refresh.
    """
    refresh = new_snapshot_id()
    manifest = []
    for table in (*DIMENSIONS, *FACT_GRAINS):
        df = read_table(spark, dimensions, table) if table in DIMENSIONS else _read(spark, root, [], table)
        df = clean_doctors(df) if table == "dim_doctor" else df
        df.write.parquet(f"{_folder(root, 'parts')}/{table}/part={refresh}")
        manifest.append((table, None, refresh, 0, None, None))
    build_calendar(spark, DEFAULT_CALENDAR).write.parquet(_folder(root, "dim_month"))
    _publish(spark, root, refresh, manifest)

    newest = f"(SELECT max_by(snapshot_id, struct(committed_at, snapshot_id)) FROM parquet.`{_folder(root, '_commits')}`)"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.dim_month AS SELECT * FROM parquet.`{_folder(root, 'dim_month')}`")
    for table in (*DIMENSIONS, *FACT_GRAINS):
        columns = ", ".join([*([FACT_KEYS[table]] if table in FACT_KEYS else []), *CLEAN_SCHEMAS[table].names])
        spark.sql(f"""CREATE OR REPLACE VIEW {database}.{table} AS SELECT {columns} FROM parquet.`{_folder(root, 'parts')}/{table}`
                      WHERE part IN (SELECT part FROM parquet.`{_folder(root, 'manifest')}` WHERE refresh = {newest} AND table_name = '{table}')""")
    for view in VIEW_BUILDERS:
        path = f"{_folder(root, 'kpis')}/{view}"
        query = (RX_ENRICHED_VIEW.format(database=database) if view == "rx_enriched" else
                 f"SELECT * EXCEPT (refresh) FROM parquet.`{path}` WHERE refresh = {newest}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query}")


def _merged(current: DataFrame, arrived: DataFrame, table: str, last_key: int) -> tuple[DataFrame, int]:
    """The first load of every grain with its key, and the last key given.

    New grains get their keys by month, then by the rest of the grain. The result lies in that order too: a range partition
    holds rows of few months, so it can be written by month as it is.
    """
    key = FACT_KEYS[table]
    grain = sorted(FACT_GRAINS[table], key=lambda c: c != "month_id")
    rest = [c for c in arrived.columns if c not in grain and c != "extracted_at"]
    rows = current.unionByName(arrived, allowMissingColumns=True).repartitionByRange(*grain)
    best = rows.groupBy(*grain).agg(F.min(F.struct("extracted_at", *rest)).alias("best"), F.max(key).alias(key)).select(key, *grain, "best.*")
    # New grains come first in each partition, so that their row numbers have no gaps.
    placed = durable(best.sortWithinPartitions(F.col(key).isNotNull(), *grain)
                     .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")))
    counts = placed.where(F.col(key).isNull()).groupBy("_part").agg(F.count("*").alias("n"), F.min("_row").alias("first")).orderBy("_part").collect()
    starts = []
    for part, n, first in counts:
        starts.append((part, last_key + 1 - first))
        last_key += n
    # One row for each partition with new grains.
    shifts = F.broadcast(placed.sparkSession.createDataFrame(starts, "_part int, _shift bigint"))
    keyed = placed.join(shifts, "_part", "left").withColumn(key, F.coalesce(key, F.col("_row") + F.col("_shift")))
    return keyed.drop("_part", "_row", "_shift"), last_key


def _arrived(spark: SparkSession, arrivals: str, table: str, files: list[str]) -> DataFrame:
    """The possible rows of a fact's extract files, given as ``_metadata.file_path`` has them."""
    # Spark gives the paths URL-encoded, and takes them as patterns.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(f)) for f in files]
    rows = spark.read.schema(RAW_SCHEMAS[table]).option("basePath", table_path(arrivals, table)).parquet(*paths)
    return drop_impossible(rows, FACT_MEASURES[table])


def _apply(arrivals: str, root: str, progress: str) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        manifest = _manifest(spark, root)
        if any(r["progress"] == progress and r["batch"] >= number for r in manifest):
            return
        refresh, files = new_snapshot_id(), batch.distinct().collect()
        parts = {(r["table_name"], r["month_id"]): r["part"] for r in manifest}
        last_keys = {r["table_name"]: r["last_key"] for r in manifest}
        for table in FACT_GRAINS:
            own = [r["file"] for r in files if r["table_name"] == table]
            if not own:
                continue
            arrived = _arrived(spark, arrivals, table, own)
            months = {r["month_id"] for r in arrived.select("month_id").distinct().collect()}
            if not months:
                continue
            merged, last_keys[table] = _merged(_read(spark, root, manifest, table, months), arrived, table, last_keys[table])
            # Files hold one month each; a month with many rows gets several.
            (merged.withColumn("part", F.concat(F.lit(f"{refresh}."), F.coalesce(F.col("month_id").cast("string"), F.lit("none"))))
             .write.mode("append").partitionBy("part").parquet(f"{_folder(root, 'parts')}/{table}"))
            parts |= {(table, m): f"{refresh}.{'none' if m is None else m}" for m in months}
        _publish(spark, root, refresh, [(t, m, part, last_keys[t], progress, number) for (t, m), part in parts.items()])

    return apply


def start_refresh(spark: SparkSession, arrivals: str, root: str, progress: str, *, files_per_batch: int = 100,
                  available_now: bool = True) -> StreamingQuery:
    """Start applying the extract files in ``arrivals`` (a folder for each fact) to the warehouse in ``root``.

    ``progress`` keeps what has been read; a restart with the same folder goes on from there.
    """
    # The stream only tells which files are new; each fact's columns are then read from its own files.
    files = reduce(DataFrame.unionByName, [
        spark.readStream.schema(RAW_SCHEMAS[t]).option("maxFilesPerTrigger", files_per_batch).parquet(table_path(arrivals, t))
        .select(F.lit(t).alias("table_name"), F.col("_metadata.file_path").alias("file")) for t in FACT_GRAINS])
    writer = files.writeStream.foreachBatch(_apply(arrivals, root, progress)).option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 day")).start()


def fact_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and total of every fact: table_name, row_count, total."""
    return reduce(DataFrame.unionByName, [
        tables[t].agg(F.count("*").alias("row_count"), F.coalesce(F.sum(c), F.lit(0)).cast("decimal(24,2)").alias("total"))
        .select(F.lit(t).alias("table_name"), "row_count", "total") for t, c in TOTALS.items()])
