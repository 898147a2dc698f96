"""Mixing sources to target weights, in equal blocks of words apportioned by Sainte-Laguë.

The mix is counted in blocks of ``block_words`` words. Blocks go to the source with the
highest quotient target / (2 x blocks so far + 1), which keeps every source within
about a block of its target, and a source's blocks go to its shards by the same rule
over the shards' sizes. Within a shard documents stand in a seeded order, as a ring:
the shard's blocks are taken one after another from a seeded first block on, going
round again where a source is repeated. So the choice is random by document, and only
the two documents at the ends of a shard's run are cut.

Only totals by source and shard reach the driver: at most 1,024 rows for each source.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.llm.columns import set_aside

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARDS = 1024
DOCS_PER_SHARD = 500
ADDED = ("size", "source_size", "target", "taken", "parts")
PLAN_SCHEMA = pa.schema({"_source": pa.string(), "_cell": pa.int32(), "_shard": pa.int32(), "_ring": pa.int64(), "_first": pa.int64(),
                         "_run": pa.int64(), "source_size": pa.int64(), "target": pa.float64()})


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                   most_repeats: float) -> dict[str | None, float]:
    """Split ``total`` words by weight; no source gets over ``most_repeats`` times its size.

    What a full source can't take is shared among the others by weight, until none is
    above its limit.
    """
    targets = {s: 0.0 for s in sizes}
    open_sources, rest = {s for s in sizes if sizes[s] and weights[s] > 0}, total
    while open_sources:
        unit = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > most_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(most_repeats * sizes[s] if full else weights[s] * unit)
        rest -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def apportion(claims: list[float], seats: int, limits: list[int]) -> list[int]:
    """Sainte-Laguë: give out ``seats`` one by one to the highest claim / (2 x seats held + 1), up to the limits.

    Ties go to the earlier claim. The first seats, which no order could deny, are given at once.
    """
    whole = sum(claims)
    if whole <= 0 or seats <= 0:
        return [0] * len(claims)
    divisor = whole / seats
    held = [math.floor(c / divisor + 0.5) for c in claims]
    while sum(held) > seats:
        divisor *= 1 + max(1e-12, (sum(held) - seats) / seats)
        held = [math.floor(c / divisor + 0.5) for c in claims]
    held = [min(h, most) for h, most in zip(held, limits)]
    queue = [(-c / (2 * h + 1), k) for k, (c, h) in enumerate(zip(claims, held)) if c > 0 and h < limits[k]]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        if not queue:
            break
        _, k = heapq.heappop(queue)
        held[k] += 1
        if held[k] < limits[k]:
            heapq.heappush(queue, (-claims[k] / (2 * held[k] + 1), k))
    return held


@dataclass(frozen=True)
class Mix:
    """What to mix: each source's weight, the words wanted over the words there, and the most repeats of a document."""

    weigh: Callable[[list[str | None]], dict[str | None, float]]
    share: float = 1.5
    most_repeats: int = 2
    block_words: int = BLOCK_WORDS
    seed: int = 0


def repeating_weights(*pattern: float) -> Callable[[list[str | None]], dict[str | None, float]]:
    """Weights given in turn to the sources in code-point order, null last."""
    return lambda sources: {s: pattern[k % len(pattern)] for k, s in enumerate(
        sorted(sources, key=lambda s: (s is None, s or "")))}


def _plan(cells: list, mix: Mix) -> list[tuple]:
    """For each source and hash cell: its shard, the shard's length, and the run of words to take from it."""
    words, docs = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for row in cells:
        words[row["_source"]][row["_cell"]] += row["words"]
        docs[row["_source"]] += row["docs"]
    sizes = {s: sum(w.values()) for s, w in words.items()}
    targets = source_targets(sizes, mix.weigh(list(sizes)), mix.share * sum(sizes.values()), mix.most_repeats)
    # Blocks are small enough for the smallest source to get several.
    block = int(max(1, min([mix.block_words, *[t // 8 for t in targets.values() if t > 0]])))
    quotas = dict(zip(sizes, apportion([targets[s] for s in sizes], round(sum(targets.values()) / block),
                                       [mix.most_repeats * n // block for n in sizes.values()])))
    plan = []
    for source, by_cell in words.items():
        # Shards are a power of two in number, so each is a union of cells.
        shards = min(SHARDS, 1 << max(0, (docs[source] // DOCS_PER_SHARD).bit_length() - 1))
        ring = [0] * shards
        for cell, n in by_cell.items():
            ring[cell % shards] += n
        runs = apportion([float(n) for n in ring], quotas[source], [mix.most_repeats * n // block for n in ring])
        for cell in by_cell:
            shard = cell % shards
            blocks = -(-ring[shard] // block)
            first = (mix.seed * 1_000_003 + shard * 7_919 + 17) % blocks * block if blocks else 0
            plan.append((source, cell, shard, ring[shard], first, runs[shard] * block, sizes[source],
                         targets[source]))
    return plan


def word_count(text: Column | str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``parts`` added, one row for each row.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; existing columns of the new names
    are replaced. ``size`` counts words, ``target`` is the source's in words, and ``taken``
    the words that the mix takes of this document, repeats counted: 0 to ``most_repeats``
    times its size. ``parts`` lists them as word ranges (``start``, ``stop``), one for each
    pass over the document. Null sources are a source of their own; empty and null texts
    are taken 0 times; equal rows are told apart by their place only. The same input and
    seed give the same mix. An empty table gives an empty result.
    """
    docs = docs.drop(*ADDED)
    own = set_aside(docs, "doc_id", "text", "source")
    spot = F.xxhash64(F.lit(mix.seed), F.col("doc_id"))
    sized = own.withColumns({"size": word_count(), "_source": F.col("source").cast("string"), "_spot": spot,
                             "_cell": F.pmod(spot, F.lit(SHARDS)).cast("int"), "_tie": F.xxhash64("text")})
    cells = sized.groupBy("_source", "_cell").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    # As an Arrow table the plan needs no Python workers on the executors; a list of rows would start some.
    rows = [dict(zip(PLAN_SCHEMA.names, row)) for row in _plan(cells.collect(), mix)]
    plan = docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, PLAN_SCHEMA))
    # The plan has at most 1,024 rows for each source that the mix weighs.
    placed = sized.join(F.broadcast(plan).withColumnsRenamed({"_source": "_s", "_cell": "_c"}),
                        F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_cell") == F.col("_c")))
    ring = (Window.partitionBy("_source", "_shard").orderBy("_spot", "doc_id", "size", "_tie")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = placed.withColumn("_end", F.sum("size").over(ring)).withColumn("_start", F.col("_end") - F.col("size"))

    def lap(k: int) -> Column:
        """The part of the document that the run covers on its k-th way round, counted from the document's start."""
        begin = F.col("_start") + k * F.col("_ring")
        return F.struct(F.greatest(F.col("_first") - begin, F.lit(0)).cast("bigint").alias("start"),
                        F.least(F.col("_first") + F.col("_run") - begin, F.col("size")).cast("bigint").alias("stop"))

    parts = F.filter(F.array(*[lap(k) for k in range(mix.most_repeats + 1)]), lambda p: p["start"] < p["stop"])
    taken = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["stop"] - p["start"])
    return placed.withColumn("parts", parts).withColumn("taken", taken).select(
        *own.columns, *ADDED).toDF(*docs.columns, *ADDED)


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: a row for each pass over a document.

    A pass over part of a document keeps that part's words and the white space after
    them. Documents of which nothing is taken are left out.
    """
    own = set_aside(docs, "doc_id", "text", "source")
    passes = plan_mix(own, mix).withColumn("part", F.explode("parts"))
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    length = F.col("part.stop") - F.col("part.start")
    cut = F.array_join(F.slice(words, F.col("part.start").cast("int") + 1, length.cast("int")), "")
    mixed = passes.withColumn("text", F.when(length == F.col("size"), F.col("text")).otherwise(cut))
    return mixed.select(*own.columns).toDF(*docs.columns)
