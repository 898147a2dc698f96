"""Hashed n-grams of long word streams, and their exact counts over a whole corpus.

A stream holds the words of many texts as 64-bit hashes, with a ``BREAK`` behind each
text or piece. It is stored as its distinct hashes and each word's place among them.

``deal`` cuts a stream's distinct n-grams into buckets by hash, one row for each bucket,
so that a grouping by bucket brings all streams' counts of an n-gram together. An
n-gram that makes up a third of a corpus travels once for each stream, like any other,
and no bucket grows with one n-gram's count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkpi.llm.words import mix

STREAM_WORDS = 1 << 21
BUCKET_GRAMS = 1 << 21
BREAK = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def squeeze(values: np.ndarray) -> bytes:
    """Integers, compressed; most n-grams are rare, so most counts take a bit or two."""
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def expand(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True), kind)


def squeeze_ascending(grams: np.ndarray) -> bytes:
    """Ascending n-gram hashes: their steps are small, so the highest bytes, put side by side, take no room."""
    return squeeze(np.ascontiguousarray(np.diff(grams, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T))


def expand_ascending(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(expand(packed, np.uint8).reshape(8, -1).T).view("<u8")
    return np.cumsum(steps.reshape(-1), dtype=np.uint64)


def pack_stream(hashes: np.ndarray) -> dict[str, bytes]:
    """The distinct hashes of a stream in the order in which they appear, and each word's place among them."""
    coded = pa.array(hashes).dictionary_encode()
    return {"words": coded.dictionary.to_numpy().tobytes(), "codes": squeeze(coded.indices.to_numpy().astype("<u4"))}


def unpack_stream(words: bytes, codes: bytes) -> np.ndarray:
    return np.frombuffer(words, "<u8")[expand(codes, "<u4")]


def since_break(stream: np.ndarray) -> np.ndarray:
    """How many words back the last break before each word is: 1 for the first word of a piece."""
    places = np.arange(len(stream))
    last = np.maximum.accumulate(np.where(stream == BREAK, places, -1))
    return places - np.concatenate(([-1], last[:-1]))


def gram_hashes(stream: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, a hash of the n-gram that ends at each word.

    The stream counts as led by a break. The lowest two bits are zero; the third tells single words (1) from longer n-grams (0).
    """
    own = mix(stream)
    grams = [own]
    for _ in range(1, order):
        grams.append(mix(np.roll(grams[-1], 1) * _STEP + own))
    single, clear = np.uint64(4), ~np.uint64(7)
    return [(g & clear) | (single if k == 0 else np.uint64(0)) for k, g in enumerate(grams)]


def count_sorted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in ascending order, how often each occurs, and how often with its lowest bit set."""
    keys = np.sort(grams)
    bare = keys & ~np.uint64(3)
    first = np.flatnonzero(np.concatenate(([True], bare[1:] != bare[:-1]))) if len(keys) else np.zeros(0, np.int64)
    flagged = np.add.reduceat((keys & np.uint64(1)).astype(np.int64), first) if len(keys) else first
    return bare[first], np.diff(first, append=len(keys)), flagged


def deal(grams: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The buckets that hold some of the ascending ``grams``, and where each one's part lies."""
    bounds = (np.arange(1, buckets, dtype=np.float64) * (2.0 ** 64 / buckets)).astype(np.uint64)
    cuts = [0, *np.searchsorted(grams, bounds).tolist(), len(grams)]
    for bucket, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        if stop > start:
            yield bucket, slice(start, stop)


def buckets_for(grams: int) -> int:
    """How many buckets keep each near ``BUCKET_GRAMS`` n-grams."""
    return max(1, -(-grams // BUCKET_GRAMS))


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of several parts, ascending, with their counts added up."""
    grams = np.concatenate([g for g, _ in parts])
    order = np.argsort(grams)
    grams, counts = grams[order], np.concatenate([c for _, c in parts])[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else np.zeros(0, np.int64)
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def rows(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def total(df: DataFrame, column: Column | str) -> int:
    """The sum of a column, 0 for an empty table."""
    return int(df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0])
