"""Archives written and read back whole, whatever the ranges are."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random

import pytest

from cartrank.llm import warc


@pytest.fixture(scope="module")
def pages():
    r = random.Random(2)
    long = "".join(r.choice("abcdefgh é\n") for _ in range(400_000))
    shared = "<p>" + "same " * 300
    rows = [(i, f"https://example.com/{i}?q=ü", f"<p>page {i}</p>" * r.randint(0, 90)) for i in range(60)]
    # Made up: no address, one that would end its header line, no text, a text that looks like a record.
    odd = [(60, None, None), (61, "http://a\r\nWARC-Type: x", ""), (62, "", "WARC/1.1\r\n\r\nHTTP/1.1\r\n\r\nx"), (63, "u", long)]
    return rows + odd + [(i, "u", shared) for i in range(70, 80)] + [(i, "u", "short") for i in (80, 81)]


@pytest.mark.parametrize("reach", [500, 1 << 24])
def test_archives_round_trip(spark, tmp_path, pages, reach):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(table, str(tmp_path)).collect()
    assert sum(f.records for f in files) == len(pages)
    assert {f.name for f in files} == {n for n in os.listdir(tmp_path) if not n.startswith(".")}
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path), reach).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        row, payload = found[f"urn:page:{page_id}"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        copy = 70 <= page_id < 79
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:79") if copy else ("response", None))
        assert row.payload == (None if copy else payload)


def test_any_gzip_reader_opens_an_archive(spark, tmp_path, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    (file,) = warc.write_archives(table, str(tmp_path)).collect()
    with gzip.open(tmp_path / file.name) as archive:
        assert archive.read().count(b"WARC-Record-ID: <urn:page:") == len(pages)


def test_every_range_owns_the_records_that_start_in_it():
    record = lambda i: warc.page_record(f"urn:page:{i}", None, b"x" * i, None)
    stray = b"\x1f\x8b\x08 no member " + gzip.compress(b"no archive") + b"\x1f\x8b"
    parts = [record(1), stray, record(2), record(3)[:-30], record(4)]  # the fourth part is cut short
    data = b"".join(parts)
    for size in (1, 7, 100, len(data)):
        found = [
            warc.parse_record(c)["record_id"] for at in range(0, len(data), size) for c in warc.records_in(io.BytesIO(data), at, at + size)
        ]
        assert found == ["urn:page:1", "urn:page:2", "urn:page:4"]


def test_no_pages(spark, tmp_path):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(nothing, str(tmp_path / "none"))
    os.makedirs(tmp_path / "none", exist_ok=True)
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
