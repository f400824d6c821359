"""Exact substring deduplication of a corpus using a bucketed suffix array.

The goal is that of Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A window is the
first `min_bytes` bytes of a suffix. It is a duplicate if an adjacent suffix array entry has the same prefix.

1. Bucket each window by its anchor (minimizer): the minimum hash of its fixed-length substrings. Equal windows
   share an anchor, and adjacent windows usually do too, so they are grouped into one text segment.
2. Filter out segments that cannot contain duplicates because they are alone in their bucket. This keeps most of
   the corpus out of the shuffle.
3. Shuffle the remaining segments by bucket and sort their suffixes with `suffix_sort`.
4. Instead of sorting an oversized bucket, process its distinct segments recursively with longer anchors,
   eventually using the whole window as the anchor.

The same algorithm finds word-level duplicates by treating each word's hash as one symbol.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.frames import (
    content_key,
    make_balanced_groups,
    saved,
    unique_column_name,
    utf8_bytes,
)
from surgewatch.llm.hashing import (
    NOT_WHITE_SPACE,
    PrefixHashes,
    leading_bytes,
    mix64,
    word_hashes,
)
from surgewatch.llm.occurrences import map_with_occurrences
from surgewatch.llm.ragged import Ragged, enumerate_repeats, run_offsets
from surgewatch.llm.suffix_sort import sort_suffixes

_SEGMENT_DTYPE = np.dtype(
    [
        ("hash", np.uint64),
        ("start", np.int32),
        ("windows", np.int32),
        ("periodic", bool),
    ]
)
_SEGMENTED_TEXT_SCHEMA = "key binary, copies long, data binary, segments array<struct<anchor: long, start: int, windows: int, peers: long>>"
_RUN_SCHEMA = "key binary, start int, end int"
_SORTED_BYTES_PER_CALL = 1 << 19


@dataclass(frozen=True)
class SuffixDedup:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches are
    computed on the original input and never cross document boundaries. Null text is treated as empty, and texts
    shorter than `min_bytes` are unchanged. Duplicate rows count as separate occurrences, and ids are ignored.
    Long texts are processed without truncation.

    `bucket_segments` limits the number of segments per anchor sent to a task. It does not affect the result.
    """

    min_bytes: int = 400
    bucket_segments: int = 2048

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.bucket_segments) < 1:
            raise ValueError("min_bytes and bucket_segments must be positive")

    def with_spans(
        self, docs: DataFrame, text_col: str = "text", spans_col: str = "repeated_spans"
    ) -> DataFrame:
        """Add or replace `spans_col` with the sorted, maximal [start, end) byte ranges to remove."""
        return _with_repeats(
            docs,
            text_col,
            {spans_col: _RepeatSearch(self.min_bytes, self.bucket_segments)},
        )

    def with_byte_and_word_spans(
        self,
        docs: DataFrame,
        min_words: int,
        text_col: str = "text",
        spans_col: str = "repeated_spans",
        words_col: str = "repeated_words",
    ) -> DataFrame:
        """Like `with_spans`, but also add `words_col` with the spans of duplicate sequences of `min_words` words.

        These spans use word offsets, not byte offsets. They also cover duplicates that `remove` misses because
        the words are short or spaced differently. Words are split on ASCII whitespace and compared as 64-bit hashes.
        """
        if min_words < 1 or words_col.lower() == spans_col.lower():
            raise ValueError(
                "min_words must be positive, and words_col must differ from spans_col"
            )
        searches = {
            spans_col: _RepeatSearch(self.min_bytes, self.bucket_segments),
            words_col: _WordRepeatSearch(min_words, self.bucket_segments),
        }
        return _with_repeats(docs, text_col, searches)

    def remove(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Remove duplicate substrings and drop rows whose text is removed entirely.

        Partially covered characters are kept, so texts remain valid UTF-8. Rows without duplicates, including
        those with null or empty text, are returned unchanged, as are all other columns.
        """
        spans_col = unique_column_name(docs, "spans")
        data = utf8_bytes(text_col)
        no_duplicates = F.size(spans_col) == 0
        deduped = remove_spans(
            data,
            _bind_once(
                data, lambda value: _align_to_char_boundaries(value, F.col(spans_col))
            ),
        ).cast("string")
        return (
            self.with_spans(docs, text_col, spans_col)
            .filter(
                no_duplicates
                | (count_removed_bytes(F.col(spans_col)) < F.octet_length(data))
            )
            .withColumn(
                text_col, F.when(no_duplicates, F.col(text_col)).otherwise(deduped)
            )
            .drop(spans_col)
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """Find duplicate windows of `window` symbols, where each symbol is a byte."""

    window: int
    bucket_segments: int

    symbol = np.dtype(np.uint8)

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return (key, spans) for each distinct value of the binary column `data` that has a duplicate window."""
        return _merge_runs(
            self._repeated_runs(texts, self._anchors_per_window(), self._symbols)
        )

    def _symbols(self, texts: Ragged) -> Ragged:
        return texts

    def _unpacked(self, segments: Ragged) -> Ragged:
        return Ragged(
            segments.values.view(self.symbol), segments.offsets // self.symbol.itemsize
        )

    def _anchors_per_window(self) -> list[int]:
        """Return the number of candidate anchors per window at each recursion level.

        The last level sees each distinct window once, so each of its buckets holds one segment.
        """
        first_level = max(1, self.window * 3 // 4)
        return [first_level, math.isqrt(first_level), 1, 1]

    def _repeated_runs(
        self, texts: DataFrame, levels: list[int], symbols: Callable[[Ragged], Ragged]
    ) -> DataFrame:
        """Return (key, start, end) rows covering exactly the duplicate windows in the `symbols` of column `data`."""

        def segment_texts(data: Ragged) -> Ragged:
            return self._segments(symbols(data), levels[0])

        select_fn = partial(_select_candidate_segments, symbols=symbols)
        segmented = saved(
            map_with_occurrences(
                texts, segment_texts, select_fn, _SEGMENTED_TEXT_SCHEMA
            ),
            "segments",
        )
        byte_length = (F.col("windows") + (self.window - 1)) * self.symbol.itemsize
        segments = segmented.select(
            "key", "copies", "data", F.inline("segments")
        ).withColumns(
            {
                "data": F.substring(
                    "data", F.col("start") * self.symbol.itemsize + 1, byte_length
                ),
                "crowded": (F.col("peers") > self.bucket_segments)
                & F.lit(len(levels) > 1),
            }
        )
        total_bytes, has_skew = segments.agg(
            F.sum(byte_length), F.max("crowded")
        ).first()
        num_groups, group_by = make_balanced_groups(
            texts.sparkSession, (total_bytes or 0) / _SORTED_BYTES_PER_CALL
        )
        group_id = F.pmod("anchor", F.lit(num_groups)).cast("int").alias("call")
        sortable = segments.filter("NOT crowded").select(
            "key", "copies", "anchor", "start", "data", group_id
        )
        runs = group_by(sortable, "call").applyInArrow(
            lambda buckets: self._sort_buckets(buckets), _RUN_SCHEMA
        )
        if not has_skew:
            return runs

        # Run the expensive sorts in a separate job so that its shuffle is released before the next level starts.
        runs = saved(runs, "runs")
        skewed = segments.filter("crowded")
        capped_copies = skewed.select(
            "data", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(2))))
        )
        inner_runs = self._repeated_runs(
            capped_copies.select("data"), levels[1:], self._unpacked
        )
        inner_runs = saved(
            inner_runs.toDF("segment", "inner_start", "inner_end"), "inner-runs"
        )
        joined = skewed.select(
            "key", "start", content_key("data").alias("segment")
        ).join(inner_runs, "segment")
        return runs.unionByName(
            joined.selectExpr(
                "key", "start + inner_start AS start", "start + inner_end AS end"
            )
        )

    def _segments(self, texts: Ragged, anchors_per_window: int) -> Ragged:
        """Split each text into segments of at most `anchors_per_window` consecutive windows sharing an anchor."""
        window_ends = texts.offsets[1:] - self.window + 1
        has_window = texts.lengths >= self.window
        if not has_window.any():
            return Ragged(np.empty(0, _SEGMENT_DTYPE), np.zeros_like(texts.offsets))
        hashes = PrefixHashes(texts.values).of_all(self.window - anchors_per_window + 1)
        anchors = _sliding_minimum(hashes, anchors_per_window)

        bounds = np.union1d(
            run_offsets(anchors),
            [texts.offsets[:-1][has_window], window_ends[has_window]],
        )
        within_text = bounds[:-1] < window_ends[texts.rows_at(bounds[:-1])]
        starts = bounds[:-1][within_text]
        ends = bounds[1:][within_text]
        run_idx, chunk_idx = enumerate_repeats(-((starts - ends) // anchors_per_window))
        starts = starts[run_idx] + chunk_idx * anchors_per_window
        ends = np.minimum(starts + anchors_per_window, ends[run_idx])

        # A segment can contain equal windows only if the hash that slides out of one window also anchors the next.
        anchor_repeats = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
        segments = np.empty(len(starts), _SEGMENT_DTYPE)
        segments["hash"], segments["windows"] = mix64(anchors[starts]), ends - starts
        segments["start"] = starts - texts.offsets[texts.rows_at(starts)]
        segments["periodic"] = np.searchsorted(anchor_repeats, ends) > np.searchsorted(
            anchor_repeats, starts
        )
        return Ragged(segments, np.searchsorted(starts, texts.offsets))

    def _sort_buckets(self, segments: pa.Table) -> pa.Table:
        """Find duplicate windows in a batch of complete buckets. Identical segments are counted and sorted once."""
        encoded = segments["data"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct = Ragged.of(encoded.dictionary, self.symbol)
        bucket_ids = np.empty(len(distinct), np.uint64)
        bucket_ids[codes] = np.unique(
            segments["anchor"].to_numpy(), return_inverse=True
        )[1]
        segment_idx, window_idx = enumerate_repeats(distinct.lengths - self.window + 1)
        suffixes = distinct.offsets[segment_idx] + window_idx

        suffix_array, lcp = self._suffix_array(
            distinct.values, suffixes, bucket_ids[segment_idx]
        )
        matches = np.flatnonzero(lcp == self.window)
        is_duplicate = np.zeros(len(distinct.values), bool)
        is_duplicate[suffixes] = (
            np.bincount(codes, segments["copies"].to_numpy()) > 1
        )[segment_idx]
        is_duplicate[suffix_array[matches]] = is_duplicate[
            suffix_array[matches - 1]
        ] = True

        bounds = np.union1d(run_offsets(is_duplicate), distinct.offsets)
        run_starts = bounds[:-1][is_duplicate[bounds[:-1]]]
        run_ends = bounds[1:][is_duplicate[bounds[:-1]]]
        first_run = np.searchsorted(run_starts, distinct.offsets)
        row_idx, local_run_idx = enumerate_repeats(np.diff(first_run)[codes])
        run_idx = first_run[codes[row_idx]] + local_run_idx
        shift = (segments["start"].to_numpy() - distinct.offsets[codes])[row_idx]
        start = run_starts[run_idx] + shift
        end = run_ends[run_idx] + shift + self.window - 1
        return pa.table(
            {
                "key": segments["key"].take(row_idx),
                "start": start.astype("i4"),
                "end": end.astype("i4"),
            }
        )

    def _suffix_array(
        self, data: np.ndarray, suffixes: np.ndarray, bucket_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort suffixes by a packed (bucket id, prefix) key, then mergesort and return only the tied suffixes."""
        n_bytes = min(
            self.window * data.itemsize, (63 - int(bucket_ids.max()).bit_length()) // 8
        )
        keys = bucket_ids << np.uint64(8 * n_bytes) | leading_bytes(
            data.view(np.uint8), suffixes * data.itemsize, n_bytes
        )
        order = np.argsort(keys, kind="stable")
        counts = np.diff(run_offsets(keys[order]))
        return sort_suffixes(
            data,
            suffixes[order[np.repeat(counts > 1, counts)]],
            counts[counts > 1],
            self.window,
        )


class _WordRepeatSearch(_RepeatSearch):
    """Find duplicate windows where each symbol is a word hash."""

    symbol = np.dtype(np.uint64)

    def _symbols(self, texts: Ragged) -> Ragged:
        return word_hashes(texts, NOT_WHITE_SPACE)


def total_length(spans: Column) -> Column:
    """Return the number of bytes or words covered by `spans`."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def count_removed_bytes(spans: Column) -> Column:
    """Return the number of bytes covered by `spans`."""
    return total_length(spans)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from `data`. Spans must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(data))

    def extract_gaps(value: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(value, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.array_join(_bind_once(data, extract_gaps), "").cast("binary")


def _with_repeats(
    docs: DataFrame, text_col: str, searches: dict[str, _RepeatSearch]
) -> DataFrame:
    """Add a spans column for each search, using a single join so that AQE can split skewed keys."""
    texts = docs.select(utf8_bytes(text_col).alias("data"))
    join_key = unique_column_name(docs, "key")
    aliases = {
        name: unique_column_name(docs, f"{name}_found".lower()) for name in searches
    }
    span_dfs = [
        saved(search.spans(texts).toDF(join_key, aliases[name]), "repeated-spans")
        for name, search in searches.items()
    ]
    spans = reduce(
        lambda left, right: saved(left.join(right, join_key, "full"), "repeated-spans"),
        span_dfs,
    )
    joined = docs.join(
        spans, content_key(utf8_bytes(text_col)) == spans[join_key], "left"
    ).drop(join_key)
    return joined.withColumns(
        {name: F.coalesce(aliases[name], F.array()) for name in searches}
    ).drop(*aliases.values())


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func` as a lambda variable, to avoid copying a long text for every array element."""
    return F.transform(F.array(value), func)[0]


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink each span to UTF-8 character boundaries and drop spans that become empty."""

    def find_boundary(position: Column, direction: int) -> Column:
        offsets = [position + direction * step for step in range(4)]
        is_continuation = [
            F.substring(data, i + 1, F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for i in offsets
        ]
        return F.coalesce(
            *(
                F.when(~flag, i)
                for i, flag in zip(offsets, is_continuation, strict=True)
            ),
            position,
        )

    def align_span(span: Column) -> Column:
        return F.struct(
            find_boundary(span["start"], 1).alias("start"),
            find_boundary(span["end"], -1).alias("end"),
        )

    return F.filter(
        F.transform(spans, align_span), lambda span: span["start"] < span["end"]
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into (key, spans) rows.

    No two runs share a window, so sorting by start also sorts by end.
    """
    starts_sql = (
        "filter(runs, (run, i) -> i = 0 OR run.start > get(runs, i - 1).end).start"
    )
    ends_sql = "filter(runs, (run, i) -> i = size(runs) - 1 OR run.end < get(runs, i + 1).start).end"
    return (
        runs.groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
        .selectExpr(
            "key",
            f"zip_with({starts_sql}, {ends_sql}, (a, b) -> named_struct('start', a, 'end', b)) AS spans",
        )
    )


def _select_candidate_segments(
    block: pa.Table,
    segments: Ragged,
    peers: np.ndarray,
    symbols: Callable[[Ragged], Ragged],
) -> pa.Table:
    """Return the segments that may contain a duplicate window, along with their texts encoded by `symbols`."""
    has_copies = np.repeat(block["copies"].to_numpy() > 1, segments.lengths)
    is_candidate = (peers > 1) | segments.values["periodic"] | has_copies
    candidates = segments.select(is_candidate)
    fields = [
        candidates.values["hash"].astype(np.int64),
        candidates.values["start"].copy(),
        candidates.values["windows"].copy(),
    ]
    structs = pa.StructArray.from_arrays(
        [*fields, peers[is_candidate]], ["anchor", "start", "windows", "peers"]
    )
    lists = pa.ListArray.from_arrays(candidates.offsets.astype(np.int32), structs)
    texts = (
        block.select(["key", "copies", "data"])
        .append_column("segments", lists)
        .filter(candidates.lengths > 0)
    )
    data = Ragged.stack(map(symbols, Ragged.of(texts["data"]).slices())).to_binary()
    return texts.set_column(texts.schema.get_field_index("data"), "data", data)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
