"""Incremental refresh of the cleaned prescription fact from a stream of extracts.

Extract files arrive in a folder in load order. A streaming aggregation keeps,
per grain (doctor, product, month), the best row seen so far: the earliest
``extracted_at``, ties to the smallest (units, revenue, new patients). There is
no watermark, so a row arriving twenty months late still lands in its own
month; the state store holds one row per grain.

Each micro-batch appends the grains it improved to a change log under a fresh
attempt folder. The current fact is the same "best row per grain" reduction
over the log, so a batch replayed after a restart, or an attempt cut short,
can add duplicate candidates but never changes or doubles a result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldkpi.operators.clean import drop_impossible, first_load_per_grain
from fieldkpi.sources.schemas import FACT_GRAINS, FACT_MEASURES, RAW_SCHEMAS

TABLE = "fact_prescriptions"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
RANKED = ("extracted_at", "units_prescribed", "revenue", "new_patient_count")


def best_per_grain(stream: DataFrame) -> DataFrame:
    """Streaming best row per grain among rows with valid measures."""
    valid = drop_impossible(stream, FACT_MEASURES[TABLE])
    best = valid.groupBy(*FACT_GRAINS[TABLE]).agg(F.min(F.struct(*[F.col(c) for c in RANKED])).alias("b"))
    return best.select(*FACT_GRAINS[TABLE], *[F.col(f"b.{c}").alias(c) for c in RANKED])


def _append_to_log(log_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        path = f"{log_dir.rstrip('/')}/epoch={epoch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)
    return write


def start_refresh(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str, *,
                  files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the refresh stream over the extract files in ``source_dir``.

    ``checkpoint_dir`` keeps source offsets and aggregation state, so a restart
    resumes where the last committed batch stopped.
    """
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        # One state row per grain for the whole fact: keep it in RocksDB rather than on the JVM heap.
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    raw = (spark.readStream.schema(RAW_SCHEMAS[TABLE]).option("maxFilesPerTrigger", files_per_batch)
           .parquet(source_dir))
    writer = (best_per_grain(raw).writeStream.outputMode("update").foreachBatch(_append_to_log(log_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_fact(spark: SparkSession, log_dir: str) -> DataFrame:
    """The cleaned prescription fact as of the last written batch, raw column order."""
    log = spark.read.schema(RAW_SCHEMAS[TABLE]).parquet(log_dir)
    cols = [f.name for f in RAW_SCHEMAS[TABLE].fields]
    return first_load_per_grain(log.select(*cols), FACT_GRAINS[TABLE])
