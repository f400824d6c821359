"""Write pages to WARC 1.1 archives with a capture index, and fetch them by URL.

Each record is a separate gzip member, so the index can point directly to it. Payloads are deduplicated: a page
with a duplicate payload gets a `revisit` record that references the `response` record storing it.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from surgewatch.llm.capture_index import CaptureIndex
from surgewatch.llm.frames import content_key, saved, shuffle_partitions, utf8_bytes
from surgewatch.llm.members import MemberReader, MemberWriter, qualify_path
from surgewatch.sinks.folders import exists

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for revisits whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = pa.schema(
    {
        "url": "string",
        "record_id": "string",
        "original_url": "string",
        "original_id": "string",
    }
    | {"file": "string", "offset": "int64", "length": "int64"}
)
_PAGE_SCHEMA = pa.schema(
    {"page_id": "int64", "url": "string", "record_type": "string", "refers_to": "int64"}
    | {"payload_digest": "string", "payload": "binary"}
)
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcArchive:
    """A write-once directory with the archive files in `warc` and their `CaptureIndex` in `index`."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        gzip_level: int = 3,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per (page_id, url, html) row, with the UTF-8 encoded html as its payload.

        Among pages sharing a payload of at least `min_revisit_bytes`, the one with the highest id is the response
        and the rest are revisits. Null ids sort lowest, and ties go to the greater URL. Rows that are identical
        in all three columns produce identical records. A null html or URL is archived as an empty string.
        Payloads are never truncated, other columns are ignored, and an empty DataFrame produces an empty
        archive. Raises FileExistsError if the directory already contains an archive.
        """
        if exists(self.spark, f"{self.path}/index/shards"):
            raise FileExistsError(f"{self.path} holds an archive already")
        page = F.struct(
            F.col("page_id").cast("long").alias("page_id"),
            F.make_valid_utf8("url").alias("url"),
        )
        pages = pages.select(page.alias("page"), utf8_bytes("html").alias("payload"))
        pages = pages.withColumn("key", content_key("payload"))
        originals = saved(
            pages.where(F.octet_length("payload") >= min_revisit_bytes)
            .groupBy("key")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies"),
            "originals",
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_records, self._archives, date, file_bytes, gzip_level
        )
        captures = pages.join(originals, "key", "left").mapInArrow(
            write_partition, from_arrow_schema(_CAPTURE_SCHEMA)
        )
        self.index.write(saved(captures, "captures"), block_lines)

    def fetch(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Read all records that match one of `urls` by `url_key`, without scanning the archives.

        The columns are `page_id`, `url`, `record_type`, `refers_to` (the page id of a revisit's response),
        `payload_digest` (base32 SHA-1) and `payload`, which is read from the response for revisits. Unknown and
        duplicate URLs add no rows. The read fails if a payload does not match its record's digest.
        """
        captures = saved(
            self.index.lookup(urls.select(F.col(url_col).alias("url"))),
            "found-captures",
        )
        revisits = captures.where("original_id IS NOT NULL")
        location = F.struct("file", "offset", "length")
        originals = saved(
            self.index.lookup(revisits.select(F.col("original_url").alias("url")))
            .groupBy(F.col("record_id").alias("original_id"))
            .agg(F.min(location).alias("original")),
            "found-originals",
        )
        return (
            revisits.join(originals, "original_id", "left")
            .unionByName(
                captures.where("original_id IS NULL"), allowMissingColumns=True
            )
            .select("url", location.alias("place"), "original")
            # Set the partition count explicitly: these rows are tiny, but the records they point to are large.
            .repartitionByRange(shuffle_partitions(self.spark), "place")
            .sortWithinPartitions("place")
            .mapInArrow(
                partial(_read_records, self._archives), from_arrow_schema(_PAGE_SCHEMA)
            )
        )

    @property
    def index(self) -> CaptureIndex:
        """The index of all records."""
        return CaptureIndex(
            self.spark, f"{self.path}/index", from_arrow_schema(_CAPTURE_SCHEMA).toDDL()
        )

    @property
    def _archives(self) -> str:
        return qualify_path(self.spark, f"{self.path}/warc")


def _write_records(
    folder: str,
    date: str,
    file_bytes: int,
    gzip_level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with MemberWriter(folder) as writer:
        for batch in batches:
            captures = []
            for row, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"], strict=True
            ):
                if writer.name is None or writer.size >= file_bytes:
                    writer.start(".warc.gz")
                    writer.append(_file_header(writer.name, date))
                capture, record = _build_page_record(
                    row["page"], row["original"], row["key"], payload.as_py(), date
                )
                capture["file"], capture["offset"], capture["length"] = writer.append(
                    record, gzip_level
                )
                captures.append(capture)
            yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with MemberReader(folder) as record_reader, MemberReader(folder) as original_reader:
        for batch in batches:
            pages, buffered_bytes = [], 0
            for capture in batch.to_pylist():
                pages.append(_read_page(capture, record_reader, original_reader))
                buffered_bytes += len(pages[-1]["payload"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                    pages, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _read_page(
    capture: dict, record_reader: MemberReader, original_reader: MemberReader
) -> dict:
    headers, payload = _parse_record(record_reader.read(*capture["place"].values()))
    page = {
        "page_id": _page_id(headers),
        "url": capture["url"],
        "record_type": headers["WARC-Type"],
    }
    if page["record_type"] == REVISIT:
        original_headers, payload = _parse_record(
            original_reader.read(*capture["original"].values())
        )
        page["refers_to"] = _page_id(original_headers)
    digest = _digest(payload)
    if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return page | {"payload_digest": digest, "payload": payload}


def _build_page_record(
    page: dict, original: dict | None, key: bytes, payload: bytes, date: str
) -> tuple[dict, bytes]:
    """Build the capture index entry and WARC record for a page."""
    capture = {"url": page["url"], "record_id": _record_id(page, key)}
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": f"<urn:uuid:{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _header_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original in (None, page):
        return capture, _format_record(headers, http_header.encode() + payload)
    capture |= {
        "original_url": original["url"],
        "original_id": _record_id(original, key),
    }
    headers |= {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": f"<urn:uuid:{capture['original_id']}>",
        "WARC-Refers-To-Target-URI": _header_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return capture, _format_record(headers, http_header.encode())


def _file_header(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, filename)}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _format_record(
        headers, b"software: surgewatch\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP body."""
    header_bytes, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _record_id(page: dict, payload_key: bytes) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a response written by another task."""
    return str(
        uuid.uuid5(
            uuid.NAMESPACE_URL, f"{page['page_id']} {payload_key.hex()} {page['url']!a}"
        )
    )


def _page_id(headers: Mapping[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None


def _header_uri(url: str | None) -> str:
    return quote(url or "", safe=punctuation)


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
