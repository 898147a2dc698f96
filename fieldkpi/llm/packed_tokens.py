"""Token ids of a corpus as fixed-width bit-packed blocks, in document order.

The dataset is a Parquet folder in which every row is a block: the ids of some
consecutive documents, each id in the fewest bits that hold the vocabulary,
least significant bit first, with the documents' ids and offsets beside them.
Blocks lie in ascending doc_id order, ``shard`` by ``shard`` and ``block`` by
``block``. Parquet keeps minimum and maximum doc_id for each row group, so a reader
finds a document or a position without scanning, and ``unpack_ids`` takes any
range of a block straight out of its bytes. Spark's writer commits the files, so
lost executors leave neither gaps nor repeats.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkpi.llm.words import mix, release_memory, text_bytes, text_slices

END_ID = 0
BLOCK_IDS = 1 << 17
BLOCK_SCHEMA = """shard int, block bigint, shard_start bigint, bits int, first_doc bigint, last_doc bigint,
                  doc_ids array<bigint>, ends array<bigint>, ids binary"""
# Each worker remembers pieces of up to KEY_BYTES bytes and PIECE_IDS ids in a table of fixed size, 41 or 57 bytes a place.
KNOWN_PIECES, KEY_BYTES, PIECE_IDS = 1 << 19, 24, 8
# For each length up to KEY_BYTES, which bytes of a key count.
KEY_MASKS = (np.where(np.arange(KEY_BYTES) < np.arange(KEY_BYTES + 1)[:, None], 255, 0)).astype(np.uint8).view(np.uint64)
# How byte-level BPE tokenizers split a text before they encode its parts.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Their vocabulary spells each byte as one printable character: itself, or else the next one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {b: chr(b if b in _PRINTABLE else 256 + sum(x not in _PRINTABLE for x in range(b))) for b in range(256)}
PIECE_STARTS = BYTE_SYMBOLS[ord(" ")] + BYTE_SYMBOLS[ord("\n")]
WHITE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"


def bits_needed(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed block, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype(np.uint32)
    skipped = start * bits // 8
    part = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - skipped, skipped)
    flat = np.unpackbits(part, bitorder="little")[start * bits - skipped * 8:][:(stop - start) * bits]
    return (flat.reshape(-1, bits).astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class WordwiseEncoder:
    """Encodes whole texts, running the tokenizer's model once for each distinct piece of them.

    A byte-level tokenizer splits a text by a fixed pattern and encodes the parts one
    by one. A single blank or line feed between two other characters always begins a
    part, so the pieces between them encode as they do in the whole text. Texts in
    which these touch other white space, or that hold one of the tokenizer's added
    tokens, are encoded in one go, and so are all texts if the tokenizer is of
    another kind.
    """

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        splitter = self.tokenizer.pre_tokenizer
        self.by_piece = (isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
                         and not splitter.add_prefix_space and self.tokenizer.normalizer is None)
        self.parts = regex.compile(BYTE_LEVEL_PARTS).findall
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join([f"[ \\n]{WHITE}", f"{WHITE}[ \\n]", r"\x00", *added])
        narrow = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.keys = np.zeros((KNOWN_PIECES, KEY_BYTES // 8), np.uint64)
        self.sizes, self.ids = np.zeros(KNOWN_PIECES, np.uint8), np.zeros((KNOWN_PIECES, PIECE_IDS), narrow)

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each piece, and all ids in order. A piece starts with a blank or line feed and has no other."""
        parts = "\0".join(self.parts("".join(pieces))).encode().decode("latin-1").translate(BYTE_SYMBOLS)
        parts = parts.split(BYTE_SYMBOLS[0])
        encode = self.tokenizer.model.tokenize
        ids_of = {p: [t.id for t in encode(p)] for p in set(parts)}
        found = [ids_of[p] for p in parts]
        first = np.fromiter((p[0] in PIECE_STARTS for p in parts), bool, len(parts))
        lengths = np.add.reduceat(np.fromiter(map(len, found), np.int64, len(found)), np.flatnonzero(first))
        return lengths, np.fromiter(chain.from_iterable(found), np.uint32)

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces in a row, and where each piece's begin and the last one's end.

        A piece's place in the table follows from its bytes, which are compared in full. A new piece
        takes the place of the one before it, so the table stays useful from task to task.
        """
        data, offsets = text_bytes(pieces)
        size = np.diff(offsets)
        short = size <= KEY_BYTES
        windows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(KEY_BYTES, np.uint8)), KEY_BYTES)
        keys = windows[offsets[:-1]].view(np.uint64) & KEY_MASKS[np.minimum(size, KEY_BYTES)]
        place, known = keys[:, 0], short
        for k in range(1, keys.shape[1]):
            place = mix(place) + keys[:, k]
        place = (mix(place) % np.uint64(KNOWN_PIECES)).astype(np.int64)
        there = self.keys[place]
        for k in range(keys.shape[1]):
            known = known & (there[:, k] == keys[:, k])
        lengths = np.where(known, self.sizes[place], 0).astype(np.int64)
        if not known.all():
            lengths[~known], new_ids = self._encode_new(pieces.filter(pa.array(~known)).to_pylist())
        ends = np.cumsum(lengths)
        ids, of_known = np.empty(lengths.sum(), np.uint32), np.repeat(known, lengths)
        ids[of_known] = self.ids[place[known]][np.arange(PIECE_IDS) < lengths[known][:, None]]
        if not known.all():
            ids[~of_known] = new_ids
            kept = np.flatnonzero(~known & short & (lengths <= PIECE_IDS))
            kept = kept[np.unique(place[kept], return_index=True)[1]]
            at = (ends - lengths)[kept][:, None] + np.arange(PIECE_IDS)
            self.ids[place[kept]] = ids[np.minimum(at, len(ids) - 1)]
            self.keys[place[kept]], self.sizes[place[kept]] = keys[kept], lengths[kept]
        return ids, np.concatenate(([0], ends))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, each text closed by ``END_ID``, and where each text ends. Null is empty."""
        texts = pc.fill_null(texts, "")
        # With a line feed before it, a text's first piece is like any other; its id is left out below.
        led = pc.binary_join_element_wise("\n", texts, "")
        odd = pc.match_substring_regex(led, self.odd).to_numpy(zero_copy_only=False)
        plain = ~odd if self.by_piece else np.zeros(len(texts), bool)
        lists = pc.split_pattern(pc.replace_substring(led.filter(pa.array(plain)), "\n", " \n"), " ")
        parents, pieces = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False), pc.list_flatten(lists)
        later = np.diff(parents, prepend=-1) == 0
        parents, pieces = parents[later], pieces.filter(pa.array(later))
        blank = pc.if_else(pc.starts_with(pieces, "\n"), "", " ")
        coded = pc.binary_join_element_wise(blank, pieces, "").dictionary_encode()
        piece = coded.indices.to_numpy(zero_copy_only=False)
        piece_ids, bounds = self._piece_ids(coded.dictionary)
        starts, ends = bounds[piece], bounds[piece + 1]
        starts = starts + (np.diff(parents, prepend=-1) != 0)
        lengths = ends - starts
        by_piece = piece_ids[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)]

        total = np.zeros(len(texts), np.int64)
        total[plain] = np.bincount(parents, lengths, int(plain.sum()))
        in_one_go = [self.tokenizer.encode(t, add_special_tokens=False).ids
                     for t in texts.filter(pa.array(~plain)).to_pylist()]
        total[~plain] = list(map(len, in_one_go))
        ends = np.cumsum(total + 1)
        ids = np.full(int((total + 1).sum()), END_ID, np.uint32)
        body = np.ones(len(ids), bool)
        body[ends - 1] = False
        of_plain = np.repeat(plain, total + 1)
        ids[body & of_plain] = by_piece
        ids[body & ~of_plain] = np.fromiter(chain.from_iterable(in_one_go), np.uint32)
        return ids, ends


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordwiseEncoder:
    """One encoder for each Python worker, as reading a vocabulary takes a while."""
    return WordwiseEncoder(tokenizer_json)


def _pack(tokenizer_json: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        bits = bits_needed(encoder.tokenizer.get_vocab_size())
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([x[0] for x in held])
            ids = np.concatenate([x[1] for x in held])
            before = np.cumsum([0, *(len(x[1]) for x in held)])
            ends = np.concatenate([x[2] + n for x, n in zip(held, before)])
            row = {"shard": shard, "block": block, "shard_start": start, "bits": bits,
                   "first_doc": doc_ids[0].as_py(), "last_doc": doc_ids[-1].as_py(),
                   "doc_ids": doc_ids.to_pylist(), "ends": ends.tolist(), "ids": pack_ids(ids, bits)}
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                     pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in text_slices(batches):
            ids, ends = encoder.encode(batch.column("text"))
            held.append((batch.column("doc_id"), ids, ends))
            if (n := sum(len(x[1]) for x in held)) >= BLOCK_IDS:
                yield close()
                held, block, start = [], block + 1, start + n
        if held:
            yield close()
        held = []
        release_memory()

    return blocks


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode ``text`` of every document and write the blocks to the new folder ``path``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. Each
    document ends with ``END_ID``; a null text is empty. Documents are written by
    ascending doc_id, null first, and repeated ids by a hash of their text. The
    tokenizer's file is read once, here, and sent along with the tasks, so machines
    need no copy of it. An empty table gives a readable folder without blocks.
    """
    order = ["doc_id", "_tie"]
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    blocks = ordered.mapInArrow(_pack(Path(tokenizer_file).read_text("utf-8")), BLOCK_SCHEMA)
    # Parquet looks at a page's size after 100 rows only, and would hold 100 blocks in memory for one page.
    blocks.write.option("parquet.page.size.row.check.min", 1).parquet(path)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["ids"], row["bits"], 0, row["ends"][-1]).astype("<u4")
            starts = [0, *row["ends"][:-1]]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()),
                pa.array([row["first_id"] + s for s in starts], pa.int64()),
                pa.array([e - s for s, e in zip(starts, row["ends"])], pa.int64()),
                pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, row["ends"])], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """What a folder of token blocks holds, from its ids: a row for each document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the
    closing one, and ``ids_crc32`` is the checksum of these as 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each task that wrote: few enough for one window and for a broadcast at any size of the corpus.
    shards = blocks.groupBy("shard").agg(F.max(F.col("shard_start") + F.element_at("ends", -1)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    placed = blocks.join(F.broadcast(firsts), "shard").withColumn("first_id", F.col("_first") + F.col("shard_start"))
    return (placed.select("first_id", "bits", "doc_ids", "ends", "ids")
            .mapInArrow(_digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
