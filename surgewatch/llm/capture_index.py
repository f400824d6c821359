"""A two-level index from URL keys to captures, modelled on the ZipNum indexes used by public web archives.

Each capture is a line containing a key and a JSON object. Lines are sorted by key and compressed in blocks. Each
range partition is written to one shard file, with a sparse block index in its footer: the key range and byte range
of every block. The `shards` table lists each shard's key range. A lookup is routed to the matching shards,
binary-searches their block indexes, then range-reads and binary-searches the matching blocks. The captures of one
URL may span multiple blocks and shards.
"""

import itertools
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.frames import valid_text
from surgewatch.llm.members import MemberReader, MemberWriter, qualify_path
from surgewatch.sinks.folders import write_once

_SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_URL_PATTERN = (
    r"(?s)^(?:[^/?#]*?://)?(?:[^/?#]*@)?([^/?#]*?)(:[0-9]*)?(?:/|(?=[?#])|\z)([^#]*)"
)
_LINES_PER_BATCH = 8192


def url_key(url: Column | str) -> Column:
    """Build a SURT-style sort key that groups URLs by domain.

    For example, `http://Blog.Example.com/a?b#c` becomes `com,example,blog)/a?b`. The scheme, user info and fragment
    are dropped, and control characters and spaces are replaced with `%20`. Null is treated as an empty URL.
    """
    url = F.regexp_replace(valid_text(url), r"[\x00-\x20]", "%20")
    host, port, path_and_query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","),
        port,
        F.lit(")/"),
        path_and_query,
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored under `path`. `schema` defines the capture columns and must include `url`."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, captures_df: DataFrame, block_lines: int = 1000) -> None:
        """Build the index and publish it atomically.

        Range partitioning samples `captures_df`, so materialise it first to avoid recomputation.
        """
        shards_df = (
            captures_df.select(
                F.concat_ws(" ", url_key("url"), F.to_json(F.struct("*"))).alias("line")
            )
            .repartitionByRange("line")
            .sortWithinPartitions("line")
            .mapInArrow(partial(_write_shard, self._blocks, block_lines), _SHARD_SCHEMA)
        )
        write_once(shards_df, f"{self.path}/shards")

    def lookup(self, urls_df: DataFrame) -> DataFrame:
        """Return the captures whose key matches any `url` in `urls_df`. Each capture is returned once."""
        # Small enough to collect: one row per range partition of the index.
        shards = sorted(
            map(
                tuple,
                self.spark.read.schema(_SHARD_SCHEMA)
                .parquet(f"{self.path}/shards")
                .collect(),
            )
        )

        @F.arrow_udf("array<int>")
        def find_covering_shards(keys: pa.Array) -> pa.Array:
            return pa.array(
                [list(_find_covering_ranges(shards, key)) for key in keys.to_pylist()],
                pa.list_(pa.int32()),
            )

        return (
            urls_df.select(url_key("url").alias("key"))
            .distinct()
            .select(F.explode(find_covering_shards("key")).alias("shard"), "key")
            .repartition(max(len(shards), 1), "shard")
            .sortWithinPartitions("shard", "key")
            .mapInArrow(partial(_search, self._blocks, shards), "capture string")
            .select(
                F.from_json("capture", self.schema, {"mode": "FAILFAST"}).alias(
                    "capture"
                )
            )
            .select("capture.*")
        )

    @property
    def _blocks(self) -> str:
        return qualify_path(self.spark, f"{self.path}/blocks")


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    block_index = []
    with MemberWriter(folder) as writer:
        for block in _chunks(lines, block_lines):
            if not block_index:
                writer.start(".cdx.gz")
            _, offset, length = writer.append("\n".join([*block, ""]).encode())
            block_index.append(
                (
                    block[0].partition(" ")[0],
                    block[-1].partition(" ")[0],
                    offset,
                    length,
                )
            )
        if not block_index:
            return
        shard = (
            block_index[0][0],
            block_index[-1][1],
            *writer.append(json.dumps(block_index).encode()),
        )
    yield pa.record_batch(
        [[value] for value in shard],
        ["first_key", "last_key", "file", "offset", "length"],
    )


def _search(
    folder: str, shards: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookups = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    with MemberReader(folder) as reader:
        for shard_id, rows in itertools.groupby(lookups, itemgetter(0)):
            for captures in _chunks(
                _search_shard(reader, shards[shard_id], map(itemgetter(1), rows)),
                _LINES_PER_BATCH,
            ):
                yield pa.record_batch([captures], ["capture"])


def _search_shard(
    reader: MemberReader, shard: tuple, sorted_keys: Iterable[str]
) -> Iterator[str]:
    _, _, file, *footer_range = shard
    block_index = json.loads(reader.read(file, *footer_range))
    cached_block_id, lines = None, []
    for key in sorted_keys:
        for block_id in _find_covering_ranges(block_index, key):
            if block_id != cached_block_id:
                cached_block_id = block_id
                lines = (
                    reader.read(file, *block_index[block_id][2:])
                    .decode()
                    .split("\n")[:-1]
                )
            # The space delimiter sorts before every character that can appear in a key.
            for line in lines[
                bisect_left(lines, f"{key} ") : bisect_left(lines, f"{key}!")
            ]:
                yield line[len(key) + 1 :]


def _find_covering_ranges(ranges: list, key: str) -> range:
    """Return the indexes of the sorted (first_key, last_key, ...) ranges that contain `key`."""
    return range(
        bisect_left(ranges, key, key=itemgetter(1)),
        bisect_right(ranges, key, key=itemgetter(0)),
    )


def _chunks(values: Iterator[str], size: int) -> Iterator[list[str]]:
    while chunk := list(itertools.islice(values, size)):
        yield chunk
