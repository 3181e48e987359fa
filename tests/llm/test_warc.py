"""Pages come back from their archives, whole and one by one."""

from __future__ import annotations

import base64
import hashlib

import pytest
import zstandard
from pyarrow import fs

from farebox.llm import warc

PAGES = [(1, "http://a.org/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.org/\r\nContent-Length: 9", None),
         (4, "u", ""), (5, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 7\r\n\r\n"), (6, "u", "x" * 3_000_000),
         (7, "u", "same"), (7, "u", "same"), (None, "u", "same"), (None, "u", "alone")]


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    # The last columns clash with names used inside.
    return spark.createDataFrame([(*p, "x", "y") for p in PAGES], "page_id long, url string, html string, payload string, key string")


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_archives_give_every_record_back(spark, pages, tmp_path, monkeypatch, min_bytes):
    monkeypatch.setattr(warc, "FRAME_BYTES", 1000)
    index = warc.write_archives(pages.repartition(3), f"{tmp_path}/archives", min_bytes=min_bytes)
    refers = {1: "2"} | ({3: "4", None: "7"} if not min_bytes else {})
    expected = []
    for key, _, html in PAGES:
        to = None if html == "alone" else refers.get(key)
        expected.append((str(key) if key else None, "revisit" if to else "response", digest(html), len((html or "").encode()), to,
                         None if to else (html or "").encode()))
    got = [(r["record"], r["record_type"], r["payload_digest"], r["payload_bytes"], r["refers_to"],
            r["payload"] and bytes(r["payload"]) if r["payload"] is not None else None) for r in warc.read_archives(index).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    one = warc.read_pages(index.where("page_id = 5")).collect()
    assert [(r["record"], bytes(r["payload"]).decode()) for r in one] == [("5", PAGES[4][2])]


def test_archives_are_plain_zstandard_files(spark, pages, tmp_path):
    index = warc.write_archives(pages.coalesce(1), str(tmp_path))
    files, path = fs.FileSystem.from_uri(index.first()["archive"])
    with files.open_input_stream(path, compression=None) as packed:
        text = zstandard.ZstdDecompressor().stream_reader(packed.read(), read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\n") and text.count(b"WARC-Record-ID: ") == len(PAGES)


def test_no_pages(spark, pages, tmp_path):
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path))).count() == 0
