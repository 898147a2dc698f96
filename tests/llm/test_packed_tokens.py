"""Token blocks: ids equal the tokenizer's on whole texts, and come back exactly."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from fieldkpi.llm import packed_tokens as pt

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", "a", " a", "a ", "a  b", "  ", "\n", "a\nb", "a \nb", "a\n\nb", "a\n\n", "It's they'll 's", "tab\tb c", "é ü 12 3a!? #$",
         "<|endoftext|> a", "a\x0b b", "a　b c", "a　 b", "a\x1c b", "end\n", "\x00 a", "日本語 text\nnew", None, "long " * 3000]


@pytest.mark.parametrize("bits", [1, 11, 16, 17, 31])
def test_any_range_unpacks(bits):
    ids = np.random.default_rng(1).integers(0, 2 ** bits, 999).astype(np.uint32)
    packed = pt.pack_ids(ids, bits)
    assert len(packed) == -(-999 * bits // 8)
    for start, stop in ((0, 999), (0, 0), (7, 8), (500, 777), (998, 999)):
        assert (pt.unpack_ids(packed, bits, start, stop) == ids[start:stop]).all()


def test_pieces_encode_like_whole_texts():
    encoder = pt.WordwiseEncoder(Path(FILE).read_text("utf-8"))
    ids, ends = encoder.encode(pa.array(TEXTS))
    for text, start, end in zip(TEXTS, [0, *ends[:-1]], ends):
        assert ids[start:end].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_written_blocks_read_back_in_document_order(spark, scratch_dir):
    tokenizer = pt.WordwiseEncoder(Path(FILE).read_text("utf-8")).tokenizer
    rows = [(7 * k % 101, TEXTS[k % len(TEXTS)], "x") for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(5)
    pt.write_token_blocks(docs, f"{scratch_dir}/blocks", FILE)
    found = sorted(tuple(r) for r in pt.read_token_index(spark, f"{scratch_dir}/blocks").collect())
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected
    pt.write_token_blocks(docs.limit(0), f"{scratch_dir}/none", FILE)
    assert pt.read_token_index(spark, f"{scratch_dir}/none").count() == 0


def test_blocks_stay_small_whatever_a_task_holds(spark, scratch_dir):
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 1000) AS text").coalesce(1)
    pt.write_token_blocks(docs, f"{scratch_dir}/blocks", FILE)
    blocks = spark.read.parquet(f"{scratch_dir}/blocks").selectExpr("length(ids) AS bytes", "size(doc_ids) AS docs").collect()
    assert sum(b["docs"] for b in blocks) == 600 and max(b["bytes"] for b in blocks) <= 1 << 20
