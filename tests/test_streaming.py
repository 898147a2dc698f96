"""The refresh stream, stopped and restarted between arrivals, ends at the batch-cleaned fact."""

import datetime as dt
import os

from fieldkpi.operators.clean import clean_prescriptions
from fieldkpi.sources.schemas import RAW_SCHEMAS
from fieldkpi.streaming import rx_refresh
from tests.builders import money

T = dt.datetime(2024, 2, 3)


def _arrivals():
    # Made-up extracts: a repeat, a restatement that must lose, a late row for an old month,
    # a negative row and a tie on extraction time broken by the smaller measures.
    first = [(1, 11, 202401, 5, money(50), 1, T), (1, 11, 202401, 5, money(50), 1, T),
             (2, 11, 202401, 3, money(30), 0, T), (3, 11, 202401, -1, money(-10), 0, T)]
    second = [(1, 11, 202401, 9, money(90), 2, T + dt.timedelta(days=40)),
              (2, 12, 202312, 4, money(40), 0, T + dt.timedelta(days=300)),
              (4, 11, 202402, 7, money(70), 0, T + dt.timedelta(days=30)),
              (4, 11, 202402, 6, money(60), 0, T + dt.timedelta(days=30))]
    return [first, second]


def test_restart_gives_the_batch_result(spark, scratch_dir):
    source, log, ckpt = (os.path.join(scratch_dir, d) for d in ("source", "log", "ckpt"))
    everything = []
    for rows in _arrivals():
        everything += rows
        spark.createDataFrame(rows, RAW_SCHEMAS["fact_prescriptions"]).coalesce(1).write.mode("append").parquet(source)
        rx_refresh.start_refresh(spark, source, log, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in rx_refresh.current_fact(spark, log).collect())
    want = sorted(tuple(r) for r in clean_prescriptions(
        spark.createDataFrame(everything, RAW_SCHEMAS["fact_prescriptions"])).collect())
    assert got == want
    assert {(r[0], r[2]): r[3] for r in got} == {(1, 202401): 5, (2, 202401): 3, (2, 202312): 4, (4, 202402): 6}
