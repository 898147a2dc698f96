"""Committed snapshots: replacing a set of output tables all at once.

A job writes its tables into a new snapshot folder and, only when every table
is written, appends one commit row to the dataset's commit log. Readers take
the newest committed snapshot, so they see the old set or the new set, never
a mix, and a job stopped midway leaves an uncommitted folder that no reader
ever opens; running it again simply commits a fresh snapshot. Nothing is
deleted: older snapshots stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "snapshot_id string, committed_at timestamp, tables array<string>"


def default_root(spark: SparkSession) -> str:
    """Outputs go under the session's warehouse folder unless a job is given a root."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fieldkpi"


def _dataset(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}"


def new_snapshot_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def commit_snapshot(spark: SparkSession, root: str, dataset: str, snapshot_id: str, tables: Iterable[str]) -> None:
    """Make a snapshot whose tables are all written the one that readers take; the only step they notice."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    commit = spark.createDataFrame([(snapshot_id, now, sorted(tables))], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{_dataset(root, dataset)}/_commits")


def write_snapshot(spark: SparkSession, root: str, dataset: str, tables: dict[str, DataFrame]) -> str:
    """Write every table into a new snapshot of ``dataset``, then commit it; returns the snapshot id."""
    sid = new_snapshot_id()
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(snapshot_path(root, dataset, sid, name))
    commit_snapshot(spark, root, dataset, sid, tables)
    return sid


def latest_snapshot(spark: SparkSession, root: str, dataset: str) -> str | None:
    """The newest committed snapshot id of ``dataset``, or None before the first commit."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{_dataset(root, dataset)}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = commits.orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc()).select("snapshot_id").first()
    return row[0] if row else None


def snapshot_path(root: str, dataset: str, snapshot_id: str, table: str) -> str:
    """Where a snapshot keeps a table; a snapshot folder reads back like a folder of extracts."""
    return f"{snapshot_folder(root, dataset, snapshot_id)}/{table}.parquet"


def snapshot_folder(root: str, dataset: str, snapshot_id: str) -> str:
    return f"{_dataset(root, dataset)}/snapshots/{snapshot_id}"


def read_snapshot_table(spark: SparkSession, root: str, dataset: str, table: str,
                        snapshot_id: str | None = None) -> DataFrame:
    """A table of the given (default: newest committed) snapshot."""
    sid = snapshot_id or latest_snapshot(spark, root, dataset)
    if sid is None:
        raise FileNotFoundError(f"no committed snapshot of {dataset} under {root}")
    return spark.read.parquet(snapshot_path(root, dataset, sid, table))
