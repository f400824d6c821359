"""Check fingerprints against a pure-Python reference, and similarity scores against known edit counts."""

import math

import pytest
from pyspark.sql import functions as F

from surgewatch.llm import fingerprints
from surgewatch.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.helpers import assert_same_rows
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text, table, replace_random_words

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 10 * seed) for seed in range(1, 12)),
    generate_text(5, 51),
    generate_text("long", 25_000),
]


def reference_fingerprint(text):
    raw = (text or "").encode()
    data = (bytes(4) + raw + bytes(4)).translate(fingerprints._BYTE_PERMUTATION)
    counts = [0] * 128
    for (_, second_offset, third_offset), (a, b, c) in zip(
        fingerprints._TRIPLETS, fingerprints._FACTORS.tolist(), strict=True
    ):
        for i in range(len(data) - 4):
            counts[
                (a * data[i] + b * data[i + second_offset] + c * data[i + third_offset])
                % 65536
                // 512
            ] += 1
    quartiles = [sorted(counts)[index] for index in (31, 63, 95)]
    codes = [sum(count > quartile for quartile in quartiles) for count in counts]
    high_bits, low_bits = (
        int("".join(str(code >> shift & 1) for code in codes), 2) for shift in (1, 0)
    )
    checksum = (
        sum(
            count * fingerprints._BYTE_PERMUTATION[bucket]
            for bucket, count in enumerate(counts)
        )
        % 251
    )
    length_code = int(2 * math.log2(len(raw))) + 1 if raw else 0
    q1_ratio, q2_ratio = (
        15 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]
    )
    return f"{checksum:02x}{length_code:02x}{q1_ratio:x}{q2_ratio:x}{high_bits:032x}{low_bits:032x}"


def reference_difference(left, right):
    def parse_digest(digest):
        high_bits = int(digest[6:38], 16)
        low_bits = int(digest[38:], 16)
        header = [int(part, 16) for part in (digest[2:4], digest[4], digest[5])]
        return header + [
            2 * (high_bits >> bit & 1) + (low_bits >> bit & 1) for bit in range(128)
        ]

    diffs = [
        abs(a - b) for a, b in zip(parse_digest(left), parse_digest(right), strict=True)
    ]
    header_distance = (left[:2] != right[:2]) + sum(
        diff if diff < 2 else 12 * (diff - 1) for diff in diffs[:3]
    )
    return min(
        header_distance + sum(6 if diff == 3 else diff for diff in diffs[3:]),
        MAX_DISTANCE,
    )


@pytest.fixture(scope="module")
def digests():
    return [reference_fingerprint(text) for text in TEXTS]


def test_fingerprints_match_reference_and_overwrite_existing_column(spark, digests):
    docs = (
        table(spark, enumerate(TEXTS)).withColumn("fingerprint", F.lit(1)).coalesce(1)
    )
    assert_same_rows(with_fingerprints(docs).drop("text"), enumerate(digests))


def test_distance_matches_reference(spark, digests):
    pairs = [(left, right) for left in digests for right in digests]
    result = table(
        spark, [*pairs, (None, digests[0])], "a string, b string"
    ).withColumn("d", fingerprint_distance("a", "b"))
    assert_same_rows(
        result,
        [
            *((*pair, reference_difference(*pair)) for pair in pairs),
            (None, digests[0], None),
        ],
    )


def test_similarity_decreases_with_edit_count(spark):
    rows = [
        (
            edits,
            generate_text(seed, 400),
            replace_random_words(generate_text(seed, 400), edits, seed),
        )
        for seed in range(20)
        for edits in (0, 4, 60, 400)
    ]
    pairs = table(spark, rows, "edits int, a string, b string")
    scored = pairs.select(
        "edits",
        fingerprint_similarity(fingerprint("a"), fingerprint("b")).alias("score"),
    )
    identical, few_edits, many_edits, unrelated = (
        s
        for _, s in sorted(
            scored.groupBy("edits").agg(F.collect_list("score")).collect()
        )
    )
    assert set(identical) == {1} and sum(few_edits) > sum(many_edits)
    assert min(few_edits) > 0.9 and min(many_edits) > max(unrelated)


def test_empty_table(spark):
    assert with_fingerprints(table(spark, [])).collect() == []
