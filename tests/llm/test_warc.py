"""Round-trip tests for WARC archives, using index lookups and a sequential reference reader."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from surgewatch.llm.capture_index import url_key
from surgewatch.llm.warc import WarcArchive
from tests.helpers import assert_same_rows, session_settings
from tests.llm.prose import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
HOT_URL = "https://hot.example.org/"

# Synthetic pages. Page 202 embeds WARC syntax in its URL and payload to test for injection.
ROWS = [
    *(
        (
            page_id,
            f"http://h{page_id % 7}.example.com/{page_id}",
            generate_text(page_id % 45, 30),
        )
        for page_id in range(60)
    ),
    *(
        (page_id, HOT_URL, "<p>same</p>" if page_id % 2 else generate_text(page_id, 5))
        for page_id in range(100, 160)
    ),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://a.example.com/x y\r\nWARC-Type: evil",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (203, "http://例え.example.jp/😀 ", "漢字\x00"),
    (204, "no scheme", generate_text("long", 700_000)),
    (None, "http://example.com/no-id", "<p>same</p>"),
    *[(205, "http://example.com/twice", "twice")] * 2,
]


def build_expected_records(rows, min_revisit_bytes=0):
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in ROWS
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, url, "revisit" if is_revisit else "response", (
            original_id if is_revisit else None
        ), digest, payload


def read_records_sequentially(path):
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = dict(
            line.decode()[:-2].split(": ", 1) for line in iter(stream.readline, b"\r\n")
        )
        yield headers, stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("with space")


@pytest.fixture(scope="module")
def archive(spark, folder):
    archive = WarcArchive(spark, str(folder))
    pages = table(spark, ROWS, PAGES_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("key", "page", "payload")}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        archive.write(pages, file_bytes=3000, block_lines=4)
    return archive


def test_round_trip(spark, archive):
    assert_same_rows(
        archive.fetch(table(spark, ROWS, PAGES_SCHEMA)), build_expected_records(ROWS)
    )


def test_fetch_finds_url_across_blocks_and_shards(spark, archive):
    urls = table(
        spark,
        [
            ("HTTP://HOT.example.org#top",),
            (HOT_URL,),
            ("http://zz.example.zz/",),
            ("a",),
        ],
        "url string",
    )
    assert_same_rows(
        archive.fetch(urls),
        build_expected_records(row for row in ROWS if row[1] == HOT_URL),
    )


def test_files_are_valid_warc_and_revisits_have_no_payload(archive, folder):
    records_by_file = [
        list(read_records_sequentially(path)) for path in folder.glob("warc/*.warc.gz")
    ]
    assert len(records_by_file) > 8 and all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in records_by_file
    )
    records = [record for records in records_by_file for record in records[1:]]
    assert Counter(headers["WARC-Type"] for headers, _ in records) == Counter(
        row[2] for row in build_expected_records(ROWS)
    )
    digests = {
        h["WARC-Record-ID"]: h["WARC-Payload-Digest"]
        for h, _ in records
        if h["WARC-Type"] == "response"
    }
    for headers, block in (
        record for record in records if record[0]["WARC-Type"] == "revisit"
    ):
        assert digests[headers["WARC-Refers-To"]] == headers["WARC-Payload-Digest"]
        assert block.partition(b"\r\n\r\n")[2] == b""


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        archive.write(table(spark, [], PAGES_SCHEMA))


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    rows = [row for row in ROWS if row[2] == "<p>same</p>"]
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(table(spark, rows, PAGES_SCHEMA), min_revisit_bytes=12)
    fetched = archive.fetch(table(spark, rows, PAGES_SCHEMA))
    assert_same_rows(fetched, build_expected_records(rows, 12))
    warc_file = next(tmp_path.glob("warc/*"))
    warc_file.write_bytes(warc_file.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        fetched.collect()


def test_empty_table(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(table(spark, [], PAGES_SCHEMA))
    assert archive.fetch(table(spark, ROWS[:1], PAGES_SCHEMA)).collect() == []


def test_url_key_canonicalization(spark):
    cases = [
        ("https://Blog.Example.com/A?b=c#d", "com,example,blog)/A?b=c"),
        ("http://me@example.com:8080?q", "com,example:8080)/?q"),
        ("example.com/go?to=http://b.org/x y", "com,example)/go?to=http://b.org/x%20y"),
        (None, ")/"),
    ]
    assert_same_rows(
        table(spark, cases, "url string, key string").select("url", url_key("url")),
        cases,
    )
