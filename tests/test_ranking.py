"""Distributed positions, tiles and percentiles against a brute-force pandas version."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fieldkpi.functions import ranking


def _frame(spark, n=500, groups=3, seed=3):
    rnd = random.Random(seed)
    # A third of the rows share one value, the way zero-revenue doctors do.
    rows = [(i, rnd.randrange(groups), 0 if i % 3 == 0 else rnd.randrange(50)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, g int, v long"), pd.DataFrame(rows, columns=["id", "g", "v"])


def test_global_positions_ntile_and_running_sums(spark):
    df, pdf = _frame(spark)
    got = ranking.ordered(df, [F.col("v").desc(), F.col("id").asc()], running=["v"]).withColumn(
        "tile", ranking.ntile(10)).toPandas().sort_values("position")
    want = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    assert list(got["id"]) == list(want["id"])
    assert list(got["running_v"]) == list(want["v"].cumsum())
    n = len(want)
    sizes = [n // 10 + (1 if i < n % 10 else 0) for i in range(10)]
    assert list(got["tile"]) == [t + 1 for t, s in enumerate(sizes) for _ in range(s)]


def test_grouped_positions(spark):
    df, pdf = _frame(spark)
    got = ranking.ordered(df, [F.col("v").asc(), F.col("id").asc()], group="g").toPandas()
    for g, part in pdf.groupby("g"):
        want = part.sort_values(["v", "id"]).reset_index(drop=True)
        mine = got[got.g == g].sort_values("position")
        assert list(mine["id"]) == list(want["id"])
        assert set(mine["group_rows"]) == {len(want)}


def test_ranks_over_ties(spark):
    df, pdf = _frame(spark, n=200)
    o = ranking.ordered(df, [F.col("v").desc(), F.col("id").asc()])
    got = ranking.dense_rank(ranking.tie_first(o, "v"), "v").toPandas().set_index("id")
    want_rank = pdf.set_index("id")["v"].rank(method="min", ascending=False).astype(int)
    want_dense = pdf.set_index("id")["v"].rank(method="dense", ascending=False).astype(int)
    assert (got["rnk"].sort_index() == want_rank.sort_index()).all()
    assert (got["dense_rnk"].sort_index() == want_dense.sort_index()).all()


def test_percentiles_interpolate_like_numpy(spark):
    df, pdf = _frame(spark, n=301)
    got = ranking.percentiles(df, "v", {"p25": 0.25, "p50": 0.5, "p80": 0.8}).first()
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p80", 0.8)):
        assert abs(getattr(got, name) - float(np.percentile(pdf["v"], p * 100))) < 1e-9
    by_group = {r.g: r.p for r in ranking.percentiles(df, "v", {"p": 0.75}, group="g").collect()}
    for g, part in pdf.groupby("g"):
        assert abs(by_group[g] - float(np.percentile(part["v"], 75))) < 1e-9


def test_spread_decile_matches_formula(spark):
    df = spark.range(1, 92).select(F.col("id").alias("position"), F.lit(91).alias("group_rows"))
    got = [r.d for r in df.select(ranking.spread_decile(10).alias("d")).orderBy("position").collect()]
    want = [max(1, int(np.ceil(10 * (r - 1) / 90))) for r in range(1, 92)]
    assert got == want


def test_stacked_percentiles_match_single_ones(spark):
    df, pdf = _frame(spark, n=257)
    got = ranking.percentiles_of(df, {"v50": ("v", 0.5), "v80": ("v", 0.8), "id25": ("id", 0.25)}).first()
    assert abs(got.v50 - float(np.percentile(pdf["v"], 50))) < 1e-9
    assert abs(got.v80 - float(np.percentile(pdf["v"], 80))) < 1e-9
    assert abs(got.id25 - float(np.percentile(pdf["id"], 25))) < 1e-9


def test_a_hot_value_is_spread_over_range_partitions(spark):
    # A third of the rows share one value, as zero-revenue doctors would.
    n = 3000
    df = spark.range(n).select(F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("v"))
    o = ranking.ordered(df, [F.col("v").desc(), F.col("id").asc()])
    sizes = [r[1] for r in o.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1
    assert max(sizes) < n / 3
    assert sorted(r.position for r in o.select("position").collect()) == list(range(1, n + 1))


def test_ntile_formula_matches_sql_ntile_for_many_sizes(spark):
    # NTILE puts the first (n mod k) tiles one row larger; compare with Spark's own ntile on small frames.
    from pyspark.sql import Window
    for n in (1, 2, 3, 7, 9, 10, 11, 19, 23, 100):
        df = spark.range(1, n + 1).select(F.col("id").alias("position"), F.lit(n).alias("group_rows"))
        got = [r.t for r in df.select(ranking.ntile(10).alias("t")).orderBy("position").collect()]
        want = [r.t for r in df.select(F.ntile(10).over(Window.orderBy("position")).alias("t"))
                .orderBy("position").collect()]
        assert got == want, n
