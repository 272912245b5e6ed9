"""Metadata and plain-text records derived from the responses of a web archive.

Each response gives two WARC records that refer to it: a ``metadata`` record with
what the response says about itself (status and headers as received, title,
language, links), and a ``conversion`` record with the page as plain text.  Both
keep the response's address, date and payload digest, and carry digests of their
own blocks.  Record ids follow from the response's id, so a repeated run gives the
same ones.

A response without a body, or with an empty one, gives a conversion record with an
empty block.  A comment, script or similar element that is never closed hides the
rest of its page.  Fields that are NULL are left out of the record.  Repeated responses
give repeated records.
"""

from __future__ import annotations

import gzip
import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starloom.llm.common import text_bytes

LINE = "\r\n"

# Time must grow with a page's length only, however broken it is.  So no pattern may look for the end of
# something that isn't there once for each of many beginnings: what isn't closed hides the rest of the page.
UNSEEN = re.compile(r"<!--(?:.*?-->|.*)|<(script|style|template|noscript)\b(?:.*?</\1\s*>|.*)", re.S | re.I)
TITLE = re.compile(r"<title\b[^>]*>", re.I)
TITLE_END = re.compile(r"</title\s*>", re.I)
HTML = re.compile(r"<html\b[^>]*>", re.I)
LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
LINK = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|"
    r"html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>",
    re.I,
)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
PAGE_TYPE = "struct<title: string, language: string, links: array<string>, text: string>"


def page_parts(body: str | Column) -> Column:
    """Title, language, links and visible text of an HTML page."""

    @F.arrow_udf(PAGE_TYPE)
    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array([read_page(b.as_py().decode("utf-8", "replace")) for b in bodies], PAGE_FIELDS)

    return parse(text_bytes(body))


PAGE_FIELDS = pa.struct(
    {"title": pa.string(), "language": pa.string(), "links": pa.list_(pa.string()), "text": pa.string()}
)


def read_page(page: str) -> dict:
    seen = UNSEEN.sub(" ", page)
    # Every "<" before the last ">" has an end; what follows holds no tag.
    last = seen.rfind(">") + 1
    tagged, rest = seen[:last], seen[last:]
    title, root = TITLE.search(tagged), HTML.search(tagged)
    title_end = TITLE_END.search(tagged, title.end()) if title else None
    language = LANGUAGE.search(root[0]) if root else None
    links = (LINK.search(anchor) for anchor in ANCHOR.findall(tagged))
    lines = html.unescape(TAG.sub("", BREAK.sub("\n", tagged.replace("\n", " "))) + rest.replace("\n", " ")).split("\n")
    return {
        "title": " ".join(html.unescape(tagged[title.end() : title_end.start()]).split()) if title_end else None,
        "language": language[1] if language else None,
        "links": [html.unescape(link[1] or link[2] or link[3] or "") for link in links if link],
        "text": "\n".join(words for line in lines if (words := " ".join(line.split()))),
    }


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per row of ``responses``.

    ``responses`` has record_id, target_uri, date, payload_digest, http_headers
    (the status line and headers, as one text) and body (HTML).
    """
    page = responses.select(
        "record_id", "target_uri", "date", "payload_digest", "http_headers", page_parts("body").alias("page")
    )
    received = F.filter(F.split("http_headers", "\r?\n"), lambda line: line != "")

    def header_field(line: Column, i: Column) -> Column:
        return F.concat(F.when(i == 0, F.lit("http-status: ")).otherwise(F.lit("http-header: ")), line)

    about = F.concat(
        F.transform(F.coalesce(received, F.array().cast("array<string>")), header_field),
        F.array(_field("title", F.col("page.title")), _field("language", F.col("page.language"))),
        F.transform("page.links", lambda link: F.concat(F.lit("outlink: "), F.regexp_replace(link, r"\s+", "%20"))),
    )
    metadata = F.concat(F.array_join(about, LINE), F.lit(LINE))
    records = F.array(
        _record("metadata", "application/warc-fields", metadata), _record("conversion", "text/plain", F.col("page.text"))
    )
    derived = page.select("record_id", "target_uri", "date", "payload_digest", "http_headers", F.explode(records).alias("r"))
    return derived.select(
        "r.record_type",
        _derived_id("record_id", "r.record_type").alias("record_id"),
        F.col("record_id").alias("refers_to"),
        "target_uri",
        "date",
        F.col("payload_digest").alias("source_digest"),
        F.col("http_headers").alias("source_headers"),
        "r.content_type",
        F.concat(F.lit("sha1:"), F.sha1(F.col("r.block").cast("binary"))).alias("block_digest"),
        F.octet_length("r.block").cast("long").alias("content_length"),
        "r.block",
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one per task.

    Each record is a gzip member of its own, so that readers can start at any of them.  Spark's
    text writer names the files, so they end in ``.txt``.
    """
    header = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.col("record_type")),
        _field("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        _field("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
        _field("WARC-Target-URI", F.col("target_uri")),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Source-Payload-Digest", F.col("source_digest")),
        _field("WARC-Block-Digest", F.col("block_digest")),
        _field("Content-Type", F.col("content_type")),
        _field("Content-Length", F.col("content_length").cast("string")),
    )
    whole = F.concat(header, F.lit(LINE * 2), F.col("block"), F.lit(LINE * 2))
    # The text writer puts a separator after each row: here the zero byte that every member ends with.
    members = records.select(_gzip_member(text_bytes(whole)).cast("string").alias("value"))
    members.write.option("lineSep", "\0").text(path)


@F.arrow_udf(BinaryType())
def _gzip_member(records: pa.Array) -> pa.Array:
    return pa.array([compress_record(record.as_py()) for record in records], pa.binary())


def compress_record(record: bytes) -> bytes:
    """The record as a gzip member, without the zero byte at its end.

    A member ends with the record's length, whose last byte is zero below 16 MB.  A larger
    record is followed by an empty member, which readers pass over.
    """
    member = gzip.compress(record, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _record(kind: str, content_type: str, block: Column) -> Column:
    return F.struct(F.lit(kind).alias("record_type"), F.lit(content_type).alias("content_type"), block.alias("block"))


def _derived_id(source: str, kind: str) -> Column:
    """A name-based UUID (version 8) of the source's id and the record's type."""
    digits = F.md5(F.concat_ws(" ", source, kind).cast("binary"))
    uuid = F.regexp_replace(digits, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-8$3-a$4-$5")
    return F.concat(F.lit("urn:uuid:"), uuid)
