"""WARC derivatives: a metadata record and a plain-text conversion record for every response.

Both refer to the response by its record id and keep its target and date. The metadata
record holds the source's status line, HTTP headers and payload digest; the conversion
record holds the page as plain text with a digest of its own. New record ids are derived
from the response's, so running again gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

VERSION = "WARC/1.1"
GAP = "\r\n\r\n"
BLOCK = StructType().add("block", StringType()).add("digest", StringType()).add("length", LongType())
# Comments, scripts and styles left open go on to the end of the page. The head needs no end tag: without these parts it
# holds tags only, and any other text in it already belongs to the body.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(noscript|template|title)\b.*?</\2\s*>|<title\b[^>]*>[^<]*",
                    re.S | re.I)
# The rest of a tag; a quoted value may hold ">".
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|blockquote|pre)|br|hr)\b" + ATTRIBUTES + ">", re.I)
TAG = re.compile(r"</?[a-zA-Z!?]" + ATTRIBUTES + ">?")
SPACES, BLANK_LINES = re.compile(r"[^\S\n]+"), re.compile(r"\s*\n\s*")


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block; tags may be left open."""
    shown = TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page.replace("\r", "\n").replace("\n", " "))))
    return BLANK_LINES.sub("\n", SPACES.sub(" ", html.unescape(shown))).strip()


def _digest(block: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block.encode()).digest()).decode()


@F.pandas_udf(BLOCK)
def _as_text(payload: pd.Series, kind: pd.Series) -> pd.DataFrame:
    blocks = [plain_text(p) if "html" in k else p for p, k in zip(payload, kind)]
    return pd.DataFrame({"block": blocks, "digest": map(_digest, blocks), "length": [len(b.encode()) for b in blocks]})


@F.pandas_udf(BLOCK)
def _as_fields(block: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"block": block, "digest": map(_digest, block), "length": [len(b.encode()) for b in block]})


def _field(head: str, name: str) -> Column:
    """A header field's value, or null; names in any case."""
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def _record_id(source: Column, kind: str) -> Column:
    """A name-based record id: the same response gives the same id."""
    digits = F.md5(F.concat(source, F.lit(kind)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of the WARC ``response`` records in column ``record``.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``date``, ``content_type``,
    ``digest``, ``block`` and ``record``, the whole record as text without the blank lines
    after it. Null records, those of other types and those without a record id give
    nothing. A response that is neither HTML nor plain text has a metadata record only;
    an empty page has an empty conversion. Repeated responses give repeated records.
    Other columns of ``responses`` are ignored.
    """
    part = F.split("record", GAP, 3)
    source = (responses.select(F.get(part, F.lit(0)).alias("head"), F.coalesce(F.get(part, F.lit(1)), F.lit("")).alias("http"),
                               F.coalesce(F.get(part, F.lit(2)), F.lit("")).alias("payload"))
              .where(F.lower(_field("head", "WARC-Type")) == "response")
              .select(_field("head", "WARC-Record-ID").alias("refers_to"),
                      _field("head", "WARC-Target-URI").alias("target_uri"), _field("head", "WARC-Date").alias("date"),
                      _field("head", "WARC-Payload-Digest").alias("source_digest"), "http", "payload",
                      F.lower(F.coalesce(_field("http", "Content-Type"), F.lit(""))).alias("kind"))
              .where("refers_to IS NOT NULL"))
    shared = ["refers_to", "target_uri", "date"]
    about = F.concat_ws("\r\n", F.concat(F.lit("source-payload-digest: "), "source_digest"),
                        F.concat(F.lit("source-status: "), F.regexp_extract("http", r"^[^\r\n]*", 0)),
                        F.nullif(F.regexp_extract("http", r"(?s)^[^\r\n]*\r?\n(.*)$", 1), F.lit("")))
    metadata = source.select(*shared, F.lit("metadata").alias("record_type"),
                             F.lit("application/warc-fields").alias("content_type"), _as_fields(about).alias("made"))
    conversion = source.where("kind RLIKE 'html|text/plain'").select(
        *shared, F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=UTF-8").alias("content_type"),
        _as_text("payload", "kind").alias("made"))
    both = metadata.unionByName(conversion).select("*", "made.*")
    both = both.withColumn("record_id", F.when(F.col("record_type") == "metadata", _record_id(F.col("refers_to"), "metadata"))
                           .otherwise(_record_id(F.col("refers_to"), "conversion")))
    fields = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "digest",
              "Content-Type": "content_type", "Content-Length": "length"}
    head = F.concat_ws("\r\n", F.lit(VERSION), *[F.concat(F.lit(f"{name}: "), F.col(c).cast("string")) for name, c in fields.items()])
    return both.select("record_type", "record_id", *shared, "content_type", "digest", "block",
                       F.concat(head, F.lit(GAP), "block").alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write column ``record`` as uncompressed WARC files, one for each partition."""
    records.select("record").write.option("lineSep", GAP).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, one row each, in column ``record``.

    Files that end in ``.gz`` are unpacked, each in one task; large uncompressed files are split.
    """
    parts = spark.read.text(path, lineSep=GAP + "WARC/")
    whole = F.regexp_replace("value", r"^(?!WARC/)", "WARC/")
    return parts.select(F.regexp_replace(whole, r"\r\n\r\n$", "").alias("record"))
