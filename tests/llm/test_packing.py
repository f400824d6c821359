"""Check bucket bounds against an exhaustive search, and packing plans against batch constraints."""

import itertools
import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surgewatch.llm.packing import LengthBucketPacker, optimal_bounds
from tests.helpers import assert_same_rows, session_settings
from tests.llm.prose import table

PACKER = LengthBucketPacker(max_length=100, n_buckets=4, batch_tokens=450)
SCHEMA = "doc_id long, n_tokens long"


def count_padded_tokens(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_optimal_bounds_minimize_padding(histogram, n_buckets):
    lengths = sorted(histogram)
    bounds = optimal_bounds(
        lengths, [histogram[length] for length in lengths], n_buckets
    )
    candidates = itertools.combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    assert len(bounds) <= n_buckets
    assert count_padded_tokens(histogram, bounds) == min(
        count_padded_tokens(histogram, [*candidate, lengths[-1]])
        for candidate in candidates
    )


def test_plan_assigns_each_token_once_within_batch_budget(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.expovariate(1 / 60))) for doc_id in range(500)]
    rows += [
        (None, 30),
        (None, None),
        (600, -3),
        (601, 100),
        (602, 101),
        (603, 54_321),
    ] + [(604, 7)] * 5000
    docs = table(spark, rows, SCHEMA).withColumns(
        {name: F.lit(name) for name in ("bucket", "id", "length")}
    )
    plan = PACKER.plan(docs).collect()

    lengths = [(doc_id, max(length or 0, 0)) for doc_id, length in rows]
    sequences = [
        (i, offset, min(n - offset, 100))
        for i, n in lengths
        for offset in range(0, max(n, 1), 100)
    ]
    assert_same_rows([row[:3] for row in plan], sequences)
    assert all(row[3:] == (None,) * 4 for row in plan if row.n_tokens == 0)

    histogram = Counter(row.n_tokens for row in plan if row.n_tokens)
    bounds = optimal_bounds(*zip(*sorted(histogram.items()), strict=True), 4)
    batches = defaultdict(list)
    for row in (row for row in plan if row.n_tokens):
        assert (
            row.padded_length
            == bounds[row.bucket]
            == min(bound for bound in bounds if bound >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(slots) == list(range(len(slots))) and len(slots) * n <= 450
        for (_, n), slots in batches.items()
    )
    partial_batch_counts = Counter(
        length for (_, length), slots in batches.items() if len(slots) < 450 // length
    )
    assert max(partial_batch_counts.values()) == 1

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(PACKER.plan(docs.repartition(5)), plan)


def test_padded_batches_contain_each_token_once(spark):
    rows = [(i % 30, list(range(1000 * i, 1007 * i))) for i in range(40)]
    rows += [rows[5], (None, [1, 2]), (99, None)]
    sequences = []
    for batch in PACKER.batches(
        table(spark, rows, "doc_id long, tokens array<int>"), pad_id=-1
    ).collect():
        assert len(batch.sequences) * batch.padded_length <= 450
        for doc_id, offset, count, tokens in batch.sequences:
            assert tokens[count:] == [-1] * (batch.padded_length - count)
            sequences.append((doc_id, offset, tokens[:count]))
    expected = [
        (i, offset, ids[offset : offset + 100])
        for i, ids in rows
        for offset in range(0, len(ids or []), 100)
    ]
    assert_same_rows(sequences, expected)


def test_empty_table(spark):
    assert PACKER.plan(table(spark, [], SCHEMA)).collect() == []
