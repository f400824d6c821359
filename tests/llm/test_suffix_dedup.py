"""Check duplicate spans against brute-force n-gram counts, and suffix sorting against Python's sorted()."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surgewatch.llm.hashing import GOLDEN_RATIO_64
from surgewatch.llm.suffix_dedup import SuffixDedup
from surgewatch.llm.suffix_sort import sort_suffixes
from tests.helpers import assert_same_rows
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text, table, replace_random_words


def reference_byte_spans(texts, min_bytes):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + min_bytes]
        for text in encoded_texts
        for i in range(len(text) - min_bytes + 1)
    )
    for text in encoded_texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def reference_word_spans(texts, min_words):
    tokenized_texts = [tuple((text or "").encode().split()) for text in texts]
    counts = Counter(
        words[i : i + min_words]
        for words in tokenized_texts
        for i in range(len(words) - min_words + 1)
    )
    for words in tokenized_texts:
        duplicate_mask = bytearray(len(words))
        for i in range(len(words) - min_words + 1):
            if counts[words[i : i + min_words]] > 1:
                duplicate_mask[i : i + min_words] = b"x" * min_words
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def assert_spans_with_words_match(spark, dedup, min_words, texts):
    result = dedup.with_byte_and_word_spans(table(spark, enumerate(texts)), min_words)
    expected_spans = reference_byte_spans(texts, dedup.min_bytes), reference_word_spans(
        texts, min_words
    )
    assert_same_rows(
        result, zip(range(len(texts)), texts, *expected_spans, strict=True)
    )


def assert_byte_spans_match(spark, dedup, texts):
    result = dedup.with_spans(table(spark, enumerate(texts))).select(
        "doc_id", "repeated_spans"
    )
    assert_same_rows(result, enumerate(reference_byte_spans(texts, dedup.min_bytes)))


@pytest.mark.parametrize(
    "bucket_segments", [2048, 3], ids=["sorted at once", "crowded buckets"]
)
def test_byte_spans_match_reference(spark, bucket_segments):
    passage = generate_text("passage", 90)
    digits = "".join(random.Random(0).choices("0123456789", k=1600))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000) + passage,
        passage + "|" + passage,
        *[generate_text("copy", 100)] * 5,
    ]
    texts += [generate_text(i, i) + passage + generate_text(-i, 70) for i in range(40)]
    texts += [
        replace_random_words(generate_text("near", 400), 3, seed) for seed in range(12)
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "cd" * 201,
        "efg" * 3000,
        generate_text("period", 30) * 4,
    ]
    texts += [
        f"<{digits[:399]}>",
        f"[{digits[:399]}]",
        f"<{digits[400:800]}>",
        f"[{digits[400:800]}]",
    ]
    texts += [digits[800:1100], digits[1100:1400], digits[800:1400]]
    assert_byte_spans_match(spark, SuffixDedup(bucket_segments=bucket_segments), texts)


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_byte_spans_with_binary_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(100)] + [
        "z",
        "yy",
    ]
    assert_byte_spans_match(spark, SuffixDedup(min_bytes, bucket_segments=100), texts)


@pytest.mark.parametrize(
    "bucket_segments", [2048, 3], ids=["sorted at once", "crowded buckets"]
)
def test_word_spans_match_reference(spark, bucket_segments):
    passage = generate_text("passage", 60)
    numbers = [str(number) for number in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 20_000)} {passage}",
        f"{passage} | {passage}",
        *[generate_text("copy", 100)] * 5,
    ]
    texts += [
        f"{generate_text(i, i)} {passage} {generate_text(-i, 70)}" for i in range(40)
    ]
    texts += [
        replace_random_words(generate_text("near", 400), 3, seed) for seed in range(12)
    ]
    texts += [
        "a " * 51,
        "b " * 52,
        "c d " * 27,
        "e f g " * 3000,
        "h" * 900,
        f"{generate_text('period', 30)} " * 4,
    ]
    texts += [
        separator.join(words)
        for separator in (" ", "\r\n\t")
        for words in (numbers[:50], numbers[50:101])
    ]
    texts += [
        " ".join(words) for words in (numbers[120:160], numbers[160:], numbers[120:])
    ]
    assert_spans_with_words_match(
        spark, SuffixDedup(bucket_segments=bucket_segments), 51, texts
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None, " "], ["a b a", "c", "b\xa0d"]],
    ids=["empty", "blank", "words"],
)
def test_single_word_windows(spark, texts):
    assert_spans_with_words_match(spark, SuffixDedup(), 1, texts)


def test_remove_preserves_multibyte_characters_and_extra_columns(spark):
    passage = generate_text(1, 20)
    rows = [
        (1, f"aé{passage}é"),
        (2, f"bũ{passage}è"),
        (3, passage),
        (3, passage),
        (None, None),
        (5, ""),
        (6, "own"),
    ]
    docs = table(spark, rows).withColumns(
        {name: F.lit(name) for name in ("spans", "key", "data")}
    )
    expected = [(1, "aéé"), (2, "bũè"), (None, None), (5, ""), (6, "own")]
    assert_same_rows(
        SuffixDedup(50).remove(docs),
        [(*row, "spans", "key", "data") for row in expected],
    )


def test_empty_table(spark):
    assert SuffixDedup().remove(table(spark, [])).collect() == []


@given(
    st.text("abc", min_size=12, max_size=90),
    st.integers(1, 12),
    st.sampled_from([GOLDEN_RATIO_64, 1]),
)
def test_suffix_sort_is_exact_despite_anagram_hash_collisions(text, depth, base):
    starts = range(len(text) - depth + 1)
    runs = [starts[: len(starts) // 3], starts[len(starts) // 3 :]]
    data = np.frombuffer(text.encode(), np.uint8)
    lengths = np.array([len(run) for run in runs])
    suffix_array, lcp_array = sort_suffixes(
        data, np.array(starts), lengths, depth, base
    )
    runs = [sorted(run, key=lambda start: text[start : start + depth]) for run in runs]
    assert suffix_array.tolist() == runs[0] + runs[1]
    assert lcp_array.tolist() == [
        (
            len(commonprefix([text[start:][:depth], text[run[i - 1] :][:depth]]))
            if i
            else 0
        )
        for run in runs
        for i, start in enumerate(run)
    ]
