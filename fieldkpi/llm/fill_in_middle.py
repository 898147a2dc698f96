"""Fill-in-the-middle training texts: a text's middle moves behind its suffix, each part led by a marker.

Two cuts split a text into prefix, middle and suffix. The result reads
``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form ``psm``) or ``<S>`` suffix ``<P>`` prefix
``<M>`` middle (``spm``); some texts stay as they are (``plain``), among them those that are
empty or hold a marker, so every result can be turned back.

A whole batch of texts is moved at once, as one run of bytes. Where a part begins, a
difference array holds by how much its shift differs from the part's before; the running
sum is then every byte's shift, and one scatter writes all bytes to their new places.
Turning back finds the markers and gathers the bytes by the opposite shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkpi.llm.words import text_bytes, text_slices

PLAIN, PSM, SPM = "plain", "psm", "spm"
MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
WIDTH = 3
ADDED = ("fim_text", "fim_form", "fim_chars", "prefix_chars", "middle_chars")


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _shifted(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The other place of each of ``size`` bytes, given where parts begin, in order, and how far each is moved."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:size]) + np.arange(size)


def _part_places(formed: np.ndarray, spm: np.ndarray, begins: np.ndarray, prefix: np.ndarray,
                 suffix: np.ndarray) -> dict[str, np.ndarray]:
    """Where each part of each output begins, behind its marker, given where the output does and the parts' lengths."""
    return {"prefix": begins + np.where(formed, WIDTH + np.where(spm, suffix + WIDTH, 0), 0),
            "suffix": begins + np.where(formed, WIDTH + np.where(spm, 0, prefix + WIDTH), 0),
            "middle": begins + np.where(formed, prefix + suffix + 3 * WIDTH, 0)}


def move_middles(texts: pa.Array, forms: np.ndarray, prefix_chars: np.ndarray, middle_chars: np.ndarray) -> pa.Array:
    """Each text in its form; the cuts count code points and are ignored where the form is plain."""
    data, offsets = text_bytes(texts)
    begins, ends = offsets[:-1], offsets[1:]
    formed, spm = forms != PLAIN, forms == SPM
    # A code point begins at every byte that does not continue one.
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(points, begins)
    cut = np.where(formed, points[first + np.where(formed, prefix_chars, 0)], ends)
    second = np.where(formed, points[first + np.where(formed, prefix_chars + middle_chars, 0)], ends)

    new_offsets = offsets + 3 * WIDTH * np.concatenate(([0], np.cumsum(formed)))
    places = _part_places(formed, spm, new_offsets[:-1], cut - begins, ends - second)
    starts = np.column_stack([begins, cut, second]).reshape(-1)
    moved_to = np.column_stack([places["prefix"], places["middle"], places["suffix"]]).reshape(-1)
    out = np.empty(new_offsets[-1], np.uint8)
    out[_shifted(starts, moved_to - starts, len(data))] = data
    for part, marker in MARKERS.items():
        out[places[part][formed][:, None] - WIDTH + np.arange(WIDTH)] = np.frombuffer(marker, np.uint8)
    return _texts(out, new_offsets)


def move_back(texts: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts, from ``move_middles``' results and their forms alone."""
    data, offsets = text_bytes(texts)
    begins, ends, formed = offsets[:-1], offsets[1:], forms != PLAIN
    after = {}
    for part, marker in MARKERS.items():
        a, b, c = marker
        found = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
        row = np.searchsorted(ends, found, side="right")
        found = found[formed[row] & (found + WIDTH <= ends[row])]
        if len(found) != formed.sum():
            raise ValueError(f"a text does not hold the marker {marker.decode()} exactly once")
        after[part] = begins.copy()
        after[part][formed] = found + WIDTH
    spm = forms == SPM
    # Of a plain text, everything counts as prefix.
    prefix = np.where(formed, np.where(spm, after["middle"], after["suffix"]) - WIDTH - after["prefix"], ends - begins)
    middle = np.where(formed, ends - after["middle"], 0)

    old_offsets = offsets - 3 * WIDTH * np.concatenate(([0], np.cumsum(formed)))
    starts = np.column_stack([old_offsets[:-1], old_offsets[:-1] + prefix, old_offsets[:-1] + prefix + middle]).reshape(-1)
    taken_from = np.column_stack([after["prefix"], after["middle"], after["suffix"]]).reshape(-1)
    return _texts(data[_shifted(starts, taken_from - starts, int(old_offsets[-1]))], old_offsets)


def _slices(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple]:
    """The texts and the other columns, as numpy arrays, a bounded number of bytes at a time."""
    batches = (pa.RecordBatch.from_arrays(list(arrays), ["text", "form", "prefix", "middle"][:len(arrays)])
               for arrays in columns)
    for part in text_slices(batches):
        yield (part.column(0), *[c.to_numpy(zero_copy_only=False) for c in part.columns[1:]])


def fill_in_middle(docs: DataFrame, *, seed: int = 1, formed_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """``docs`` with ``fim_text``, ``fim_form``, ``fim_chars``, ``prefix_chars`` and ``middle_chars`` added.

    ``docs`` needs ``doc_id`` and ``text``; columns of the five names are replaced. The cuts
    and the form depend on ``seed`` and ``doc_id`` alone, so reruns agree and rows that repeat
    an id are cut by the same random numbers. ``fim_chars`` is the text's length in code
    points; the other two lengths are null for plain texts. A null text counts as empty,
    and a null id is like any other id. Memory grows with the longest text, not with a batch.
    """
    kept = docs.drop(*ADDED)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")

    text = F.coalesce("text", F.lit(""))
    size = F.length(text).cast("bigint")
    cuts = [F.pmod(draw(k), size + 1) for k in (0, 1)]
    plain = (size == 0) | text.rlike("<[PSM]>") | (F.pmod(draw(2), F.lit(100)) >= formed_percent)
    form = F.when(plain, PLAIN).when(F.pmod(draw(3), F.lit(100)) < spm_percent, SPM).otherwise(PSM)

    @F.arrow_udf("string")
    def moved(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms, prefix, middle in _slices(columns):
            yield move_middles(texts, forms, prefix, middle)

    own = [F.col(f"`{c}`") for c in kept.columns]
    cut = kept.select(
        *own, form.alias("fim_form"), size.alias("fim_chars"),
        F.when(~plain, F.least(*cuts)).alias("prefix_chars"), F.when(~plain, F.abs(cuts[0] - cuts[1])).alias("middle_chars"))
    lengths = [F.coalesce(c, F.lit(0)) for c in ("prefix_chars", "middle_chars")]
    return cut.select(*own, moved(text, "fim_form", *lengths).alias("fim_text"), *ADDED[1:])


def restored_text(text: Column | str = "fim_text", form: Column | str = "fim_form") -> Column:
    """The original text of each ``fim_text``, by its form; it needs neither the cuts nor the seed."""

    @F.arrow_udf("string")
    def restored(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms in _slices(columns):
            yield move_back(texts, forms)

    return restored(text, form)
