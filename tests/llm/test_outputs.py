import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.jobs import default_tokenizer, piece_digests
from starloom.llm.packing import OpenBins, pack_documents
from starloom.llm.warc import compress_record, derive_records, read_page, write_warc
from tests.llm.corpora import ODD, frame, prose


# --- packing ---------------------------------------------------------------------

@pytest.mark.parametrize("max_tokens", [64, 2048])
def test_every_token_is_packed_once(spark, max_tokens):
    docs = [*((i, prose(i, 10 + 7 * i) + " don't, <|endoftext|> É1.") for i in range(60)), *ODD]
    random.Random(1).shuffle(docs)  # documents come in no order; packing takes them as they come
    rows = piece_digests(pack_documents(frame(spark, docs).coalesce(1), default_tokenizer(), max_tokens)).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), max_tokens):
            piece = np.array(ids[start : start + max_tokens], "<u4")
            expected.append((doc_id, start // max_tokens, start, len(piece), zlib.crc32(piece.tobytes())))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == Counter(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= max_tokens
    assert len(sequences) <= 1.03 * sum(sequences.values()) / max_tokens + 1


def test_fullest_bin_closes_first():
    # Two bins may be open; the third item closes the one with 2 units left, so the last item fits only elsewhere.
    bins = OpenBins(10, 2)
    assert [bins.place(length) for length in (8, 6, 7, 2, 4)] == [(0, 0), (1, 0), (2, 0), (2, 7), (1, 6)]


def test_no_documents_give_no_sequences(spark):
    assert pack_documents(frame(spark, ODD).limit(0), default_tokenizer()).count() == 0


# --- web archive -----------------------------------------------------------------

PAGE = """<html lang="fr"><head><title>A &amp; B</title><script>var t = "</p>";</script></head>
<body><!-- note --><p>One<b>Two</b> <a href='/x?a=1&amp;b=2'>three</a><br>caf&eacute;</p></body></html>"""


def responses(spark, *bodies):
    rows = [(f"urn:uuid:{i}", f"http://example.com/{i}", "2024-05-01T00:00:00Z", f"sha1:{i}", "HTTP/1.1 200 OK\r\nServer: s\r\n", b)
            for i, b in enumerate(bodies)]
    names = "record_id target_uri date payload_digest http_headers body".split()
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))


def test_records_refer_to_their_response(spark):
    rows = {(r.refers_to, r.record_type): r for r in derive_records(responses(spark, PAGE, None, "")).collect()}
    assert len(rows) == 6 and len({r.record_id for r in rows.values()}) == 6
    text, about = rows["urn:uuid:0", "conversion"], rows["urn:uuid:0", "metadata"]
    assert text.block == "A & B\nOneTwo three\ncafé"
    assert text.source_digest == about.source_digest == "sha1:0" and text.content_length == len(text.block.encode())
    assert about.block.split("\r\n") == [
        "http-status: HTTP/1.1 200 OK", "http-header: Server: s", "title: A & B", "language: fr", "outlink: /x?a=1&b=2", "",
    ]
    assert rows["urn:uuid:1", "conversion"].block == rows["urn:uuid:2", "conversion"].block == ""
    assert derive_records(responses(spark, PAGE).limit(0)).count() == 0


@pytest.mark.parametrize(
    "piece", ["<a ", "<!-- ", "<script>", "<title>", "<html ", "<a href=x ", "<p", "</script ", "<a> href=", "<noscript <", "<title></title "]
)
def test_broken_pages_take_time_by_their_length(piece):
    """Two megabytes of beginnings without an end, with and without a last ">"."""
    for end in ("", ">"):
        began = time.process_time()
        read_page("<p>before</p>" + piece * (2_000_000 // len(piece)) + end)
        assert time.process_time() - began < 5


def members(data):
    """The contents of each gzip member of a file."""
    while data:
        member = zlib.decompressobj(31)
        yield member.decompress(data)
        assert member.eof
        data = member.unused_data


def test_written_files_read_back(spark, tmp_path):
    records = derive_records(responses(spark, PAGE, "<p>x", None))
    write_warc(records, f"{tmp_path}/out")
    found = []
    for name in os.listdir(tmp_path / "out"):
        if name.startswith("part-"):
            for record in members((tmp_path / "out" / name).read_bytes()):
                head, _, rest = record.partition(b"\r\n\r\n")
                length = int(re.search(rb"Content-Length: (\d+)", head)[1])
                found.append((re.search(rb"Record-ID: <(.*?)>", head)[1].decode(), rest[:length].decode()))
                assert rest[length:] == b"\r\n\r\n"
    assert Counter(found) == Counter((r.record_id, r.block) for r in records.collect())


@pytest.mark.parametrize("size", [0, 1, (1 << 24) - 1, 1 << 24, (1 << 24) + 5])
def test_members_of_any_size_end_in_zero(size):
    record = b"a" * size
    first, *rest = members(compress_record(record) + b"\0")
    assert first == record and rest == [b""] * (size >= 1 << 24)
