"""Check leak detection against a reference edit distance, and LSH recall on injected benchmark items."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surgewatch.llm.cgk import infix_distance
from surgewatch.llm.decontamination import Decontaminator
from tests.helpers import assert_same_rows
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    columns = np.arange(len(text) + 1)
    text = np.frombuffer(text, np.uint8)
    row = np.zeros_like(columns)
    for byte in pattern:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (text != byte))]
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min())


def normalize_text(text):
    return re.sub(rb"[^a-z0-9\x80-\xff]+", b" ", text.lower().encode()).strip()


def add_typos(text, count, rng):
    """Return a copy of the text with `count` random deletions, substitutions or insertions."""
    chars = list(text)
    for index in rng.sample(range(len(chars)), count):
        chars[index] = rng.choice(["", "x", chars[index] + "q"])
    return "".join(chars)


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_infix_distance_matches_reference(pattern, text):
    assert infix_distance(pattern.encode(), text.encode()) == reference_edit_distance(
        pattern.encode(), text.encode()
    )


def test_fuzzy_matching_meets_target_recall_with_exact_distances(spark):
    rng = random.Random(0)
    decontaminator = Decontaminator()
    items = [generate_text(f"item {i}", 12 + i) for i in range(40)]
    noisy_items = [add_typos(item, int(0.14 * len(item)), rng) for item in items * 10]
    texts = [
        f"{generate_text(i, 20)} {noisy_item} {generate_text(-i, 20)}"
        for i, noisy_item in enumerate(noisy_items)
    ]
    expected = set()
    for doc_id, text in enumerate(texts):
        item = normalize_text(items[doc_id % 40])
        if (
            distance := reference_edit_distance(item, normalize_text(text))
        ) <= decontaminator.edit_share * len(item):
            expected.add((doc_id, doc_id % 40, distance))

    docs = table(
        spark, enumerate(texts + [generate_text(f"clean {i}", 500) for i in range(200)])
    )
    leaks = decontaminator.with_leaks(
        docs, table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    actual = {tuple(row) for row in leaks.select("doc_id", F.inline("leaks")).collect()}
    assert actual <= expected and len(expected) > 300
    assert len(actual) >= decontaminator.recall * len(expected)


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 250], ids=["one shard", "several shards"]
)
def test_leak_detection_handles_edge_cases(spark, shard_bytes):
    item = generate_text("item", 25)
    short_item = "what is six times seven"
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, short_item),
        (3, cjk_item),
        (4, None),
        (5, "x"),
        (6, "?" * 50),
    ]
    contaminated_rows = [
        (1, item, [(None, 0), (1, 0)]),
        (1, item, [(None, 0), (1, 0)]),
        (None, item.upper().replace(" ", ",\n "), [(None, 0), (1, 0)]),
        (3, f"{generate_text('long', 60_000)} {short_item}?", [(2, 0)]),
        (4, f"寒来{cjk_item}暑往 {short_item}", [(2, 0), (3, 0)]),
    ]
    rows = contaminated_rows + [
        (9, text, []) for text in (*EDGE_CASE_TEXTS, item[:80], item[80:])
    ]
    docs = (
        table(spark, [row[:2] for row in rows])
        .coalesce(1)
        .withColumns({"leaks": F.lit(0), "leaks_found": F.lit(7)})
    )
    result = Decontaminator(0.1, 0.8, shard_bytes).with_leaks(
        docs, table(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(result, [(*row, 7) for row in rows])


def test_empty_tables(spark):
    docs = table(spark, [(1, generate_text(1, 30))])
    items = table(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA)
    assert Decontaminator().keep_clean(docs, items).collect() == []
    assert Decontaminator().keep_clean(docs.limit(0), items).collect() == []
    assert_same_rows(Decontaminator().keep_clean(docs, items.limit(0)), docs)
