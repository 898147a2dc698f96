"""Near-duplicate classes of documents by weighted Jaccard similarity of their shingles.

Two texts are linked when the multisets of their five-word shingles have a
weighted Jaccard similarity (shared over combined counts) of 0.8 or more; a class
is a set of texts joined by links.

1. Exact copies collapse to one text key, so a text repeated a million times
   takes part once.
2. Every text gets a BagMinHash signature. Each shingle carries hierarchical
   Poisson processes over its discretised count, (0,1], (1,2], (2,4], (4,8] and so
   on; a point counts if it lies under the shingle's count, and each signature
   component keeps the earliest of its points. Two signatures agree in a component
   with a probability equal to the weighted Jaccard similarity.
3. Signatures are cut into bands. Texts that share a band meet in a bucket and are
   linked into families where their whole signatures agree closely enough that a
   similarity of 0.8 can't be ruled out (five standard deviations).
4. Within a family the exact multiset overlap decides every link.

Buckets and families of any size are dealt out in blocks (``meet_in_blocks``), so no
task holds a whole one, and tasks return spanning links, never all pairs. At a
similarity of 0.8 a pair shares no band, and is missed, once in 14,000 times; at
0.9, practically never.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkpi.llm.components import connected_components
from fieldkpi.llm.words import mix, text_shingles, text_slices
from fieldkpi.sources.tables import durable

BANDS, BAND_ROWS = 24, 5
COMPONENTS = BANDS * BAND_ROWS
SIMILARITY = 0.8
BLOCK_ROWS = 256
SIGNATURE_SCHEMA = "text_key binary, bands array<bigint>, signature binary"


def bag_signatures(rows: np.ndarray, shingles: np.ndarray, n_rows: int, size: int = COMPONENTS) -> np.ndarray:
    """The BagMinHash signature (``size`` 64-bit values) of each row's multiset of shingles.

    Points are drawn in order of time and only up to a limit that most rows need;
    rows with an empty component left are drawn again up to twice the limit.
    Rows without shingles keep zeros.
    """
    bits = np.uint64(44)
    keys = np.sort((rows.astype(np.uint64) << bits) | (shingles >> np.uint64(64) - bits))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(first, append=len(keys))
    row, shingle = (keys[first] >> bits).astype(np.int64), keys[first] & ((np.uint64(1) << bits) - np.uint64(1))
    total = np.bincount(row, count, n_rows)

    # One process for each level of the weight: the level's interval is (low, low + width].
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    row, shingle, count = (np.repeat(x, levels) for x in (row, shingle, count))
    low = np.where(level, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = mix(shingle * np.uint64(64) + level.astype(np.uint64) + np.uint64(1))

    times, values = np.full(n_rows * size, np.inf), np.zeros(n_rows * size, np.uint64)
    limit = size * (np.log(size) + 3) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        at = np.flatnonzero(todo[row])
        time, state = np.zeros(len(at)), seed[at]
        while len(at):
            state = state + np.uint64(0x9E3779B97F4A7C15)
            draw = mix(state)
            time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0 ** -53) / width[at]
            due = time <= limit[row[at]]
            at, time, state, draw = at[due], time[due], state[due], draw[due]
            place = mix(draw)
            under = low[at] + np.ceil(((place & np.uint64(0xFFFFFFFF)) + 0.5) * 2.0 ** -32 * width[at]) <= count[at]
            slot = row[at] * size + (((place >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
            slot, when, draw = slot[under], time[under], draw[under]
            np.minimum.at(times, slot, when)
            earliest = when == times[slot]
            values[slot[earliest]] = draw[earliest]
        todo &= np.isinf(times.reshape(n_rows, size)).any(axis=1)
        limit = limit * 2
    return values.reshape(n_rows, size)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys and a 16-bit digest of each component, for every text with words."""
    for batch in text_slices(batches):
        rows, shingles = text_shingles(batch.column("text"))
        values = bag_signatures(rows, shingles, batch.num_rows)
        filled = np.flatnonzero(np.bincount(rows, minlength=batch.num_rows))
        values = values[filled]
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(filled), BANDS))
        for k in range(BAND_ROWS):
            band = mix(band * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND_ROWS])
        digest = (values & np.uint64(0xFFFF)).astype("<u2")
        yield pa.RecordBatch.from_arrays([
            batch.column("text_key").take(pa.array(filled)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * BANDS, pa.int32()),
                                     pa.array(band.reshape(-1).view(np.int64))),
            pa.array([x.tobytes() for x in digest], pa.binary()),
        ], ["text_key", "bands", "signature"])


def meet_in_blocks(df: DataFrame, group: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal out groups of any size so that every two members of a group meet in some cell.

    A group of n members is split into k = ceil(n / block_rows) blocks by a hash of
    the member, and a cell holds two of its blocks; column ``cell`` names it. Members
    are repeated k times, and groups of one member are left out.
    """
    sizes = df.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_k")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                        lambda other: F.struct(F.least("_own", other).alias("i"), F.greatest("_own", other).alias("j")))
    # Groups of one block meet in the cell (0, 0). With more blocks a block meets itself in every cell
    # that it shares, so its own cell is left out.
    cells = F.when(F.col("_k") == 1, cells).otherwise(F.filter(cells, lambda c: c["i"] != c["j"]))
    dealt = df.join(sizes, group).withColumn("_k", blocks).withColumn("_own", own).withColumn("_c", F.explode(cells))
    return dealt.withColumn("cell", F.xxhash64(group, "_c.i", "_c.j")).drop("_n", "_k", "_own", "_c")


def _spread(df: DataFrame) -> DataFrame:
    """Bring the rows of a cell together, one cell after another."""
    return df.repartition("cell").sortWithinPartitions("cell")


def _by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell; they may begin in one Arrow batch and end in a later one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if held and held[0].column("cell")[0].as_py() != cell[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join what ``near`` joins: each member is reached once, from a member near it."""
    left = np.arange(n)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            found = near(at, left)
            queue += list(left[found])
            yield from ((at, other) for other in left[found])
            left = left[~found]


def _link_batch(table: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch:
    keys = table.column("text_key").combine_chunks()
    a, b = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
    return pa.RecordBatch.from_arrays([keys.take(a), keys.take(b)], ["a", "b"])


def _close_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links between signatures that agree as those of similar texts may."""
    least = COMPONENTS * SIMILARITY - 5 * np.sqrt(COMPONENTS * SIMILARITY * (1 - SIMILARITY))
    for table in _by_cell(batches):
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2").reshape(-1, COMPONENTS)
        links = list(_spanning_links(
            len(signatures), lambda at, left: (signatures[left] == signatures[at]).sum(axis=1) >= least))
        if links:
            yield _link_batch(table, links)


def overlaps(texts: pa.Array) -> tuple[np.ndarray, Callable[[int, np.ndarray], np.ndarray]]:
    """Each text's number of shingles, and a function giving one text's exact multiset overlap with others."""
    rows, shingles = text_shingles(texts)
    order = np.lexsort((shingles, rows))
    rows, shingles = rows[order], shingles[order]
    # The n-th repeat of a shingle in a text is an item of its own: multisets then compare as sets.
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1]))) if len(rows) else rows
    run = np.flatnonzero(new)
    repeat = np.arange(len(rows)) - np.repeat(run, np.diff(run, append=len(rows)))
    items = np.unique(mix(shingles + repeat.astype(np.uint64)), return_inverse=True)[1]
    total = np.bincount(rows, minlength=len(texts))
    starts = np.concatenate(([0], np.cumsum(total)))
    marked = np.zeros(items.max(initial=0) + 1, bool)

    def shared(at: int, others: np.ndarray) -> np.ndarray:
        own = items[starts[at]:starts[at + 1]]
        marked[own] = True
        running = np.concatenate(([0], np.cumsum(marked[items])))
        marked[own] = False
        return running[starts[others + 1]] - running[starts[others]]

    return total, shared


def _similar_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links between texts whose exact similarity reaches the threshold."""
    for table in _by_cell(batches):
        total, shared = overlaps(table.column("text"))

        def near(at: int, left: np.ndarray) -> np.ndarray:
            common = shared(at, left)
            return common >= SIMILARITY * (total[at] + total[left] - common) - 1e-9

        links = list(_spanning_links(table.num_rows, near))
        if links:
            yield _link_batch(table, links)


def text_key(text: Column | str = "text") -> Column:
    """What exact copies of a text share."""
    return F.unhex(F.md5(text))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``class_size``, ``text_key`` and ``class_key``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``class_id`` is
    the smallest doc_id of the class and ``class_size`` its number of rows. Equal
    texts share a class, empty ones included; a null text is in a class of its own
    (``text_key`` null). Repeated rows are members like any other, and rows without
    doc_id are classed by their text, with a null ``class_id`` where no member has
    an id. ``class_key`` is what a class's texts share, ids or not. An empty table gives an empty result.
    """
    keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
    texts = durable(keyed.where("text IS NOT NULL").select("text_key", "text")
                    .mapInArrow(_signatures, SIGNATURE_SCHEMA).dropDuplicates(["text_key"]))

    buckets = texts.select("text_key", F.explode("bands").alias("band"))
    met = meet_in_blocks(buckets, "band", "text_key", 4 * BLOCK_ROWS).select("text_key", "cell")
    close = _spread(met.join(texts.select("text_key", "signature"), "text_key"))
    families = connected_components(close.mapInArrow(_close_signatures, "a binary, b binary"))

    # One row carries each text: that of its smallest doc_id, which is where the texts are looked up.
    carriers = (keyed.select("doc_id", "text_key").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
                .join(families.withColumnRenamed("node", "text_key"), "text_key"))
    cells = meet_in_blocks(carriers, "component", "text_key").withColumnRenamed("text_key", "_key")
    # Of texts without an id, each is looked up once, however often it is there.
    texts_of = docs.select("doc_id", "text").where("doc_id IS NOT NULL").unionByName(
        docs.select("doc_id", "text").where("doc_id IS NULL").distinct())
    members = (cells.join(texts_of, cells["doc_id"].eqNullSafe(texts_of["doc_id"]) & (F.col("_key") == text_key()))
               .select(F.col("_key").alias("text_key"), "text", "cell"))
    classes = connected_components(_spread(members).mapInArrow(_similar_texts, "a binary, b binary"))

    ids = keyed.select("doc_id", "text_key")
    sizes = ids.where("text_key IS NOT NULL").groupBy("text_key").agg(
        F.min("doc_id").alias("low"), F.count("*").alias("n"))
    named = sizes.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
    named = named.withColumn("component", F.coalesce("component", "text_key"))
    whole = named.groupBy("component").agg(F.min("low").alias("class_id"), F.sum("n").alias("class_size"))
    by_text = named.join(whole, "component").select("text_key", "class_id", "class_size", F.col("component").alias("class_key"))
    return ids.join(by_text, "text_key", "left").select(
        "doc_id",
        F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), "text_key", "class_key")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest doc_id of each class stays.

    All columns are kept. Repeated rows count as duplicates of each other; documents
    with a null text stay, and so does one row of a class in which no row has an id.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    kept = near_duplicate_classes(docs).where("text_key IS NOT NULL").groupBy("class_key").agg(first.alias("kept")).select("kept.*")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_key().alias("text_key"))
    same = F.col("row.doc_id").eqNullSafe(kept["doc_id"]) & (rows["text_key"] == kept["text_key"])
    # The row is there more than once if both its id and its text are repeated.
    unique = rows.join(kept, same).select("row", kept["doc_id"], kept["text_key"]).dropDuplicates(["doc_id", "text_key"])
    return unique.select("row.*").unionByName(docs.where("text IS NULL"))
