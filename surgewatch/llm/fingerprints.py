"""Whole-text similarity digests, built by hashing byte triplets into buckets and quantising the counts by quartile.

The scheme follows Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), but uses a custom hash and
layout and supports texts of any length. A fingerprint is 70 hexadecimal digits:

| Digits | Content |
| --- | --- |
| 1-2 | checksum of the exact counts |
| 3-4 | text length on a log scale, base sqrt(2) |
| 5, 6 | quartile ratios Q1/Q3 and Q2/Q3, scaled to 0-15 |
| 7-38, 39-70 | high and low bits of the quartile code (0-3) for each of the 128 buckets |
"""

import itertools
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.frames import utf8_bytes
from surgewatch.llm.hashing import mix64
from surgewatch.llm.ragged import Ragged

BUCKETS = 128
WINDOW_BYTES = 5
# Texts at this distance already differ in both language and length, so larger distances add no information.
MAX_DISTANCE = 300

# Each triplet includes the window's first byte and two others, so overlapping windows never double-count it.
_TRIPLETS = [
    (0, *offsets) for offsets in itertools.combinations(range(1, WINDOW_BYTES), 2)
]
_FACTORS = (
    (mix64(np.arange(1, 3 * len(_TRIPLETS) + 1, dtype=np.uint64)) | 1)
    .astype(np.uint16)
    .reshape(-1, 3)
)
_BYTE_PERMUTATION = (
    np.argsort(mix64(np.arange(1, 257, dtype=np.uint64))).astype(np.uint8).tobytes()
)
_PADDING = bytes(WINDOW_BYTES - 1)
_HEADER_DIGITS = 6
_HEADER_STEP_PENALTY = 12
_OPPOSITE_QUARTILE_PENALTY = 3


def with_fingerprints(
    docs_df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace `output_col` with each text's fingerprint. Preserves all rows and requires no shuffle."""
    return docs_df.withColumn(output_col, fingerprint(text_col))


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of a whole text of any length. Null is treated as an empty string."""

    @F.arrow_udf("binary")
    def quartile_digest(padded: pa.Array) -> pa.Array:
        return Ragged.stack(
            map(_compute_digests, Ragged.of(padded).slices())
        ).to_binary()

    return F.lower(F.hex(quartile_digest(F.concat(F.lit(_PADDING), utf8_bytes(text)))))


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two fingerprints, from 0 (equal) to `MAX_DISTANCE`, or null if either is null."""

    def parse_fields(start: int, num_digits: int) -> list[Column]:
        return [
            F.conv(F.substring(side, start, num_digits), 16, 10).cast("long")
            for side in (left, right)
        ]

    def header_distance(start: int, num_digits: int) -> Column:
        a, b = parse_fields(start, num_digits)
        return F.greatest(F.abs(a - b), (F.abs(a - b) - 1) * _HEADER_STEP_PENALTY)

    def quartile_distance(start: int) -> Column:
        (high_a, high_b), (low_a, low_b) = parse_fields(start, 8), parse_fields(
            start + BUCKETS // 4, 8
        )
        crosses_q1 = high_a.bitwiseOR(low_a).bitwiseXOR(high_b.bitwiseOR(low_b))
        crosses_q3 = high_a.bitwiseAND(low_a).bitwiseXOR(high_b.bitwiseAND(low_b))
        distance = (
            F.bit_count(crosses_q1)
            + F.bit_count(high_a.bitwiseXOR(high_b))
            + F.bit_count(crosses_q3)
        )
        return (
            distance
            + F.bit_count(crosses_q1.bitwiseAND(crosses_q3))
            * _OPPOSITE_QUARTILE_PENALTY
        )

    header = [
        F.sign(header_distance(1, 2)).cast("long"),
        header_distance(3, 2),
        header_distance(5, 1),
        header_distance(6, 1),
    ]
    body = [
        quartile_distance(_HEADER_DIGITS + 1 + offset)
        for offset in range(0, BUCKETS // 4, 8)
    ]
    return F.when(
        F.isnotnull(left) & F.isnotnull(right),
        F.least(reduce(add, header + body), F.lit(MAX_DISTANCE)),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert `fingerprint_distance` to a similarity score in [0, 1], where 1 means equal fingerprints."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _bucket_counts(padded: Ragged) -> np.ndarray:
    """Count triplets per bucket for left-padded texts. Each text's padding also right-pads the previous text."""
    data = np.frombuffer(
        (padded.values.tobytes() + _PADDING).translate(_BYTE_PERMUTATION), np.uint8
    ).astype(np.uint16)
    first_bucket = np.repeat(np.arange(len(padded)) * BUCKETS, padded.lengths)
    counts = np.zeros(len(padded) * BUCKETS, np.int64)
    for positions, factors in zip(_TRIPLETS, _FACTORS, strict=True):
        terms = (
            data[pos : pos + len(first_bucket)] * factor
            for pos, factor in zip(positions, factors, strict=True)
        )
        counts += np.bincount(
            first_bucket + reduce(add, terms) // ((1 << 16) // BUCKETS),
            minlength=len(counts),
        )
    return counts.reshape(-1, BUCKETS)


def _compute_digests(padded: Ragged) -> Ragged:
    counts = _bucket_counts(padded)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    checksum = counts @ np.frombuffer(_BYTE_PERMUTATION, np.uint8)[:BUCKETS] % 251
    log_length = np.frexp((padded.lengths - len(_PADDING)).astype(float) ** 2)[1]
    header = np.stack(
        [checksum, log_length, 16 * ratios[:, 0] + ratios[:, 1]], axis=1
    ).astype(np.uint8)
    digests = np.hstack(
        [header, np.packbits(codes >> 1, axis=1), np.packbits(codes & 1, axis=1)]
    )
    return Ragged.with_lengths(digests.ravel(), np.full(len(digests), digests.shape[1]))
