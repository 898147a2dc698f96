"""Whole texts as word and shingle hashes, in numpy, a bounded slice at a time.

A word is a run of characters other than ASCII white space. A shingle is five
words in a row; a text of one to four words has a single shingle of all its
words, and a text without words (or a null one) has none. Hashes depend on the
words alone, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 19


def release_memory() -> None:
    """Give freed memory back to the machine: Python workers live on between tasks, beside the executor's own memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library keeps freed numpy arrays otherwise
    if trim:
        trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text at most, and one row at least.

    Very long documents would otherwise multiply the memory that a batch of a
    fixed number of rows needs.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row each word belongs to, and the words, of all texts in order."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(texts)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(words), 0)
    return rows[filled.to_numpy(zero_copy_only=False)].astype(np.int64), words.filter(filled)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    if not len(distinct):
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(distinct.astype(object), categorize=False)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(rows: np.ndarray, words: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every shingle, repeats included, given each word's row and hash."""
    if not len(words):
        return rows[:0], words[:0]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    lengths = np.diff(starts, append=len(rows))
    short = lengths < size
    if short.any():
        # Pad texts shorter than a shingle, so that all their words make one.
        at = np.repeat((starts + lengths)[short], (size - lengths)[short])
        rows = np.insert(rows, at, np.repeat(rows[starts[short]], (size - lengths)[short]))
        words = np.insert(words, at, np.uint64(0))
    n = len(words) - size + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    inside = rows[:n] == rows[size - 1:]
    return rows[:n][inside], mix(hashes[inside])


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every shingle of every text."""
    rows, words = split_words(texts)
    return shingle_hashes(rows, hash_words(words))
