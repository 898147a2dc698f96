"""Ranking, tiles and exact percentiles over entity-sized data without one-task windows.

A window with ``orderBy`` but no ``partitionBy`` sorts every row in a single
task. That is fine for months, channels or regions, but not for doctors,
territories or hospitals, whose count grows with the data. ``ordered`` gives
each row its 1-based position in a total order instead:

1. range-partition the rows on the order (Spark samples the keys, so a value
   shared by a third of the rows is still split across partitions by the tie
   breaker), and materialise that assignment once in the checkpoint folder;
2. number rows and run sums inside each range partition;
3. add the counts and sums of all earlier partitions, taken from a table with
   one row per partition (bounded by the partition count, hence broadcast).

NTILE, RANK, DENSE_RANK, PERCENT_RANK, running totals over ties and exact
interpolated percentiles are all derived from that position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.sources.tables import durable

POSITION = "position"
GROUP_ROWS = "group_rows"


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered(df: DataFrame, order: Sequence[Column], *, group: str | None = None,
            running: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` (1..n in ``order`` within ``group``), ``group_rows`` (n) and
    ``running_<c>`` (sum of ``c`` over positions up to this one) and ``total_<c>`` (its sum
    over the whole group) for each ``running`` column.

    ``order`` must be a total order (end it with a key) for positions to be reproducible.
    Rows are range-partitioned, sorted within each partition and numbered there
    (``monotonically_increasing_id`` counts consecutively inside a partition), and
    that numbering is checkpointed; positions then need only a table with one row
    per partition and group. Running sums add one window per range partition.
    """
    keys = ([F.col(group).asc_nulls_first()] if group else []) + list(order)
    ranged = durable(df.repartitionByRange(_partitions(df), *keys).sortWithinPartitions(*keys)
                     .withColumn("_pid", F.spark_partition_id())
                     .withColumn("_row", F.monotonically_increasing_id()))
    part = ["_pid"] + ([group] if group else [])
    if running:
        w = Window.partitionBy(*part).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranged = ranged.select("*", *[F.sum(c).over(w).alias(f"_run_{c}") for c in running])

    stats = ranged.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"),
        *[F.sum(c).alias(f"_sum_{c}") for c in running])
    scope = Window.partitionBy(*([group] if group else []))
    before = scope.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *[F.col(c).alias(f"_o{c}") for c in part], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(scope).alias(GROUP_ROWS),
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_start_{c}") for c in running],
        *[F.sum(f"_sum_{c}").over(scope).alias(f"total_{c}") for c in running])

    if group is None:
        # One row per range partition: a size bounded by the partition count.
        joined = ranged.join(F.broadcast(offsets), ranged["_pid"] == offsets["_o_pid"])
    else:
        cond = (ranged["_pid"] == offsets["_o_pid"]) & ranged[group].eqNullSafe(offsets[f"_o{group}"])
        joined = ranged.join(offsets, cond)
    out = joined.select(
        *[ranged[c] for c in df.columns],
        (F.col("_start") + F.col("_row") - F.col("_first") + 1).cast("long").alias(POSITION),
        F.col(GROUP_ROWS),
        *[(F.col(f"_start_{c}") + F.col(f"_run_{c}")).alias(f"running_{c}") for c in running],
        *[F.col(f"total_{c}") for c in running])
    return out


def ntile(k: int, position: str = POSITION, n: str = GROUP_ROWS) -> Column:
    """SQL NTILE(k) from a position: k near-equal tiles, the first (n mod k) one row larger."""
    pos, total = F.col(position), F.col(n)
    q = F.floor(total / k)
    r = total % k
    big = r * (q + 1)
    return (F.when(pos <= big, F.floor(F.try_divide(pos - 1, q + 1)) + 1)
            .otherwise(r + F.floor(F.try_divide(pos - big - 1, q)) + 1)).cast("int")


def spread_decile(k: int = 10, position: str = POSITION, n: str = GROUP_ROWS) -> Column:
    """max(1, ceil(k (r - 1) / (n - 1))), 1 when n = 1: tiles spread over the rank range."""
    pos, total = F.col(position), F.col(n)
    raw = F.floor(F.try_divide(F.lit(k) * (pos - 1) + total - 2, total - 1))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond)
    return out.drop(*[f"_k_{k}" for k in keys])


def tie_first(df: DataFrame, value: str, *, group: str | None = None, name: str = "rnk",
              position: str = POSITION) -> DataFrame:
    """RANK: the first position of each run of equal ``value`` (rows ordered by ``value``).

    The per-value table is built by a partial aggregate, so a hot value costs one
    row per map task; AQE splits the hot side of the join back.
    """
    keys = ([group] if group else []) + [value]
    firsts = df.groupBy(*keys).agg(F.min(position).cast("int").alias(name))
    return _null_safe_join(df, firsts, keys)


def dense_rank(df: DataFrame, value: str, *, descending: bool = True, group: str | None = None,
               name: str = "dense_rnk") -> DataFrame:
    """DENSE_RANK of ``value``: the position of the value among the distinct values."""
    keys = ([group] if group else []) + [value]
    direction = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    distinct = ordered(df.select(*keys).distinct(), [direction], group=group)
    ranks = distinct.select(*keys, F.col(POSITION).cast("int").alias(name))
    return _null_safe_join(df, ranks, keys)


def percentiles(df: DataFrame, column: str | Column, probs: Mapping[str, float], *,
                group: str | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation between ordered values, NULLs ignored.

    Same definition as SQL ``percentile_cont`` / Spark ``percentile``, but computed
    from positions, so no task ever buffers a whole group's values. Returns one
    row per group (one row in all for the global case, NULLs when no values),
    with one column per entry of ``probs``.
    """
    value = F.col(column) if isinstance(column, str) else column
    cols = ([F.col(group)] if group else []) + [value.cast("double").alias("_v")]
    vals = df.select(*cols).filter(F.col("_v").isNotNull())
    o = ordered(vals, [F.col("_v").asc()], group=group)
    pos, n = F.col(POSITION), F.col(GROUP_ROWS)
    wanted = None
    aggs = []
    for name, p in probs.items():
        h = (n - 1) * F.lit(float(p))
        lo, hi = F.floor(h) + 1, F.ceil(h) + 1
        hit = (pos == lo) | (pos == hi)
        wanted = hit if wanted is None else wanted | hit
        v_lo = F.max(F.when(pos == lo, F.col("_v")))
        v_hi = F.max(F.when(pos == hi, F.col("_v")))
        frac = F.max(h - F.floor(h))
        aggs.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    picked = o.filter(wanted)
    if group:
        return picked.groupBy(group).agg(*aggs)
    return picked.agg(*aggs)


def percentiles_of(df: DataFrame, specs: Mapping[str, tuple[str | Column, float]]) -> DataFrame:
    """Exact interpolated percentiles of several columns in one ordering pass; one row.

    ``specs`` maps an output name to (column, p). The columns are stacked as
    (measure, value) rows and ordered within each measure, so the whole set
    costs a single range partition and checkpoint whatever the number of columns.
    """
    sources: list[str | Column] = []
    for col, _ in specs.values():
        if not any(col is s or (isinstance(col, str) and col == s) for s in sources):
            sources.append(col)

    def index_of(col) -> int:
        return next(i for i, s in enumerate(sources) if col is s or (isinstance(col, str) and col == s))

    items = [F.struct(F.lit(i).alias("_m"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("_v"))
             for i, c in enumerate(sources)]
    stacked = df.select(F.explode(F.array(*items)).alias("_s")).select("_s._m", "_s._v").filter(
        F.col("_v").isNotNull())
    o = ordered(stacked, [F.col("_v").asc()], group="_m")
    pos, n, m = F.col(POSITION), F.col(GROUP_ROWS), F.col("_m")
    wanted = None
    aggs = []
    for name, (col, p) in specs.items():
        i = index_of(col)
        h = (n - 1) * F.lit(float(p))
        lo, hi = F.floor(h) + 1, F.ceil(h) + 1
        mine = m == i
        hit = mine & ((pos == lo) | (pos == hi))
        wanted = hit if wanted is None else wanted | hit
        v_lo = F.max(F.when(mine & (pos == lo), F.col("_v")))
        v_hi = F.max(F.when(mine & (pos == hi), F.col("_v")))
        frac = F.max(F.when(mine, h - F.floor(h)))
        aggs.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    return o.filter(wanted).agg(*aggs)


def tiles(df: DataFrame, key: str, values: Mapping[str, str], k: int, *, descending: bool = True) -> DataFrame:
    """NTILE(k) of several value columns, each ordered by value then ``key``, in one ordering pass.

    The value columns are stacked as (measure, key, value) rows and ordered
    within each measure, so every tiling shares one range partition and one
    checkpoint. Returns one row per ``key`` with a column per entry of ``values``.
    """
    items = [F.struct(F.lit(name).alias("_m"), F.col(key).alias("_k"), F.col(col).cast("double").alias("_v"))
             for name, col in values.items()]
    stacked = df.select(F.explode(F.array(*items)).alias("_s")).select("_s._m", "_s._k", "_s._v")
    direction = F.col("_v").desc() if descending else F.col("_v").asc()
    o = ordered(stacked, [direction, F.col("_k").asc()], group="_m")
    tiled = o.select("_m", "_k", ntile(k).alias("_t"))
    return tiled.groupBy(F.col("_k").alias(key)).agg(
        *[F.max(F.when(F.col("_m") == name, F.col("_t"))).alias(name) for name in values])


def with_serial_key(df: DataFrame, name: str, order: Sequence[Column], *, group: str | None = None) -> DataFrame:
    """A dense 1..n key in ``order`` (within ``group``), as a load would assign a serial column."""
    o = ordered(df, order, group=group)
    return o.select(F.col(POSITION).alias(name), *df.columns)
