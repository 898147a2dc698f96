"""Benchmark passages in documents, found by SimHash fingerprints of item-sized windows.

For every benchmark item, a window of at most 16 words slides over every document
(window sizes step by a quarter, so items share them). Each window's 64-bit SimHash is
looked up among the fingerprints of windows spread over the items.
Fingerprints are indexed by four blocks of 16 bits, each with its one-bit neighbours:
of two fingerprints that differ in up to seven bits, some block differs in one at most,
so the index finds every fingerprint within that radius. Candidates are then checked
word by word: the item and the passage must share five-word shingles to a weighted
Jaccard similarity of 0.8 or more.

A passage of that similarity has at most a fifth of the item's shingles missing. In an item
of fewer than 49 words no single change in the middle is that small, so its middle window
stays whole; longer items have more windows side by side than such changes can reach.
Words are compared in lower case.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkpi.llm.words import SHINGLE_WORDS, hash_words, mix, split_words, text_slices

SIMILARITY = 0.8
RADIUS = 7
ITEMS_PER_PASS = 20_000
STRETCH_WORDS = 1900
LONGEST_WINDOW = 16
MATCHES = "array<struct<item_id:bigint,start_word:bigint,similarity:double>>"


def window_size(words: int) -> int:
    """The window for an item of ``words`` words: 4, 5, 6, 8, 10, 13 or 16, up to six tenths of it; shorter items are one window."""
    if words < SHINGLE_WORDS:
        return words
    size = 4
    while (larger := math.floor(size * 1.25 + 0.5)) <= min(0.6 * words, LONGEST_WINDOW):
        size = larger
    return size


def window_starts(words: int) -> list[int]:
    """Where the windows of an item begin: one in the middle of a short item, side by side in a longer one.

    An item of fewer than 44 words is less than 0.8 similar once a word in its middle is changed, added or missing.
    """
    size = window_size(words)
    count = 1 if words < 44 else words // size
    return [(words - count * size) // 2 + k * size for k in range(count)]


def fingerprints(words: np.ndarray, sizes: Iterable[int]) -> dict[int, np.ndarray]:
    """The SimHash of every window of each size: a bit is set if it is in more than half of the words' hashes.

    Set bits are counted for windows of 1, 2, 4, ... words, each from two of half its
    size; windows of other sizes are put together from these. Short stretches of words
    are treated in turn, so that the counts stay in the processor's cache.
    """
    found: dict[int, list[np.ndarray]] = {size: [np.zeros(0, np.uint64)] for size in sizes}
    longest = max(found, default=1)
    for start in range(0, len(words), STRETCH_WORDS):
        stretch = words[start:start + STRETCH_WORDS + longest - 1]
        bits = np.unpackbits(mix(stretch).view(np.uint8)).reshape(-1, 64)
        counts = [bits.astype(np.min_scalar_type(longest), copy=False)]
        for size in found:
            windows = min(len(stretch) - size + 1, STRETCH_WORDS)
            if windows <= 0:
                continue
            while 2 ** len(counts) <= size:
                half = 2 ** (len(counts) - 1)
                counts.append(counts[-1][:-half] + counts[-1][half:])
            total, at = None, 0
            for k in range(size.bit_length()):
                if size >> k & 1:
                    part = counts[k][at:at + windows]
                    total, at = part if total is None else total + part, at + 2 ** k
            found[size].append(np.packbits((total > size // 2).reshape(-1)).view(np.uint64))
    return {size: np.concatenate(prints) for size, prints in found.items()}


def _shingles(words: np.ndarray) -> Counter:
    """Runs of five words; fewer words make a single run."""
    items = words.tolist()
    return Counter(tuple(items[k:k + SHINGLE_WORDS]) for k in range(max(len(items) - SHINGLE_WORDS, 0) + 1) if items)


def _spans(hits: list[tuple[int, int, int]], length: int) -> set[tuple[int, int]]:
    """Passages to compare with an item of ``length`` words, given for each window found where the item would
    then begin, the window's place in the item, and how many bits of its fingerprint differ.

    Each window suggests a passage of the item's length. Where words are missing or added between
    windows, they suggest shifted passages; these also count as one, from the first window's start to the last one's end.
    """
    spans = {(start, start + length) for start, _, _ in hits}
    if len(spans) > 1:
        by_start = sorted(hits)
        group = [by_start[0]]
        for hit in [*by_start[1:], None]:
            if hit is None or hit[0] - group[-1][0] > length // 4:
                # A window is also found a word or two beside its place, but with more bits differing.
                first = min(group, key=lambda h: (h[1], h[2]))
                last = min(group, key=lambda h: (-h[1], h[2]))
                span = first[0], last[0] + length
                if 0.8 * length <= span[1] - span[0] <= 1.25 * length:
                    spans.add(span)
                group = []
            group.append(hit)
    return spans


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    either = sum((a | b).values())
    return sum((a & b).values()) / either if either else 0.0


@dataclass(frozen=True)
class WindowIndex:
    """Fingerprints of one window size, by block: sorted block values with the fingerprint each belongs to."""

    fingerprints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    values: list[np.ndarray]
    owners: list[np.ndarray]
    present: np.ndarray

    @staticmethod
    def build(fingerprints: list[int], items: list[int], offsets: list[int]) -> WindowIndex:
        prints = np.array(fingerprints, np.uint64)
        flips = np.array([0, *(1 << k for k in range(16))], np.uint16)
        near = [blocks[:, None] ^ flips for blocks in prints.view(np.uint16).reshape(-1, 4).T]
        order = [np.argsort(x, axis=None, kind="stable") for x in near]
        present = np.zeros((4, 1 << 16), bool)
        for k, x in enumerate(near):
            present[k, x.ravel()] = True
        return WindowIndex(prints, np.array(items), np.array(offsets), [x.ravel()[o] for x, o in zip(near, order)],
                           [o // len(flips) for o in order], present)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` and the indexed fingerprints within the radius of each."""
        blocks, found = prints.view(np.uint16).reshape(-1, 4), []
        for k in range(4):
            at = np.flatnonzero(self.present[k][blocks[:, k]])
            low = np.searchsorted(self.values[k], blocks[at, k], "left")
            count = np.searchsorted(self.values[k], blocks[at, k], "right") - low
            place = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            at, owner = np.repeat(at, count), self.owners[k][place]
            close = np.bitwise_count(prints[at] ^ self.fingerprints[owner]) <= RADIUS
            found.append(np.column_stack([at[close], owner[close]]))
        pairs = np.unique(np.vstack(found), axis=0)
        return pairs[:, 0], pairs[:, 1]


class BenchmarkIndex:
    """Items by window size, ready to be looked up from whole documents."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        rows, words = split_words(pc.utf8_lower(pa.array(texts, pa.string())))
        hashes = hash_words(words)
        cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
        self.item_ids, entries = item_ids, {}
        self.words = [hashes[a:b] for a, b in zip(cuts, cuts[1:])]
        self.shingles = [_shingles(w) for w in self.words]
        for item, own in enumerate(self.words):
            if not len(own):
                continue
            size = window_size(len(own))
            prints = fingerprints(own, [size])[size]
            entries.setdefault(size, []).extend((prints[start], item, start) for start in window_starts(len(own)))
        self.by_size = {size: WindowIndex.build(*zip(*found)) for size, found in entries.items()}

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, float]]]:
        """For each text, the items found in it: id, first word of the passage, similarity."""
        rows, words = split_words(pc.utf8_lower(texts))
        words = hash_words(words)
        first = np.searchsorted(rows, np.arange(len(texts) + 1))
        hits: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
        for size, prints in fingerprints(words, self.by_size).items():
            index = self.by_size[size]
            at, owner = index.within_radius(prints)
            inside = rows[at] == rows[at + size - 1]
            at, owner = at[inside], owner[inside]
            offset, differ = index.offsets[owner], np.bitwise_count(prints[at] ^ index.fingerprints[owner])
            for row, item, *hit in zip(*[x.tolist() for x in (rows[at], index.items[owner], at - offset, offset, differ)]):
                hits[row, item].append(tuple(hit))
        best: list[dict[int, tuple[float, int]]] = [{} for _ in range(len(texts))]
        for (row, item), found in hits.items():
            for start, stop in _spans(found, len(self.words[item])):
                begin, end = max(start, first[row]), min(stop, first[row + 1])
                alike = similarity(self.shingles[item], _shingles(words[begin:end]))
                if alike >= SIMILARITY:
                    passage = (alike, int(first[row] - begin))
                    best[row][item] = max(best[row].get(item, passage), passage)
        return [[(self.item_ids[i], -start, alike) for i, (alike, start) in sorted(found.items())] for found in best]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``docs`` with an array column ``benchmark_matches``: item_id, start_word and similarity of each item found.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. An item is listed
    once for a document, at its most similar passage (the first of equals), whose start may lie a few words off where it is edited. A null or
    empty text has no matches; an item of fewer than five words is found only where all its words
    stand in order. Items with repeated ids or texts count one by one. A column of that name in ``docs`` is
    replaced. Documents are not shuffled. Items are the query set: they are sent to the
    tasks in passes of about ``items_per_pass``, whatever their number.
    """
    docs = docs.drop("benchmark_matches")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    passes = math.ceil(items.count() / items_per_pass)
    found = [F.array().cast(MATCHES)]
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        if part:
            found.append(_searcher(docs, BenchmarkIndex([r["item_id"] for r in part], [r["text"] for r in part]))("text"))
    return docs.withColumn("benchmark_matches", F.concat(*found))


def _searcher(docs: DataFrame, index: BenchmarkIndex):
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(MATCHES)
    def search(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match = pa.struct({"item_id": pa.int64(), "start_word": pa.int64(), "similarity": pa.float64()})
        for part in text_slices((pa.RecordBatch.from_arrays([texts], ["text"]) for texts in arrays), max_bytes=1 << 18):
            found = shared.value.search(part.column("text"))
            yield pa.array([[dict(zip(match.names, x)) for x in row] for row in found], pa.list_(match))

    return search
