"""Check the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgewatch.llm.jaccard import JaccardJoin
from tests.helpers import assert_same_rows
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text, table, replace_random_words


def shingles(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def brute_force_clusters(rows, shingle_size=5, threshold=Fraction(3, 4)):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in neighbors[k]} - visited:
            visited |= frontier
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            neighbors[i]
        )


@pytest.fixture(scope="module")
def rows():
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE  two\n",
        "É a",
        "é a",
        generate_text("long", 30_000),
        generate_text("long", 29_000),
    ]
    texts += [
        replace_random_words(generate_text("crowd", 90), i % 6, i) for i in range(90)
    ]
    texts += [f"{generate_text('template', 40)} page{i}" for i in range(20)]
    texts += [
        f"{generate_text('loose template', 24)} {generate_text(i, 5)}"
        for i in range(20)
    ] * 2
    texts += [
        replace_random_words(generate_text(i // 3, 70), i % 3, i) for i in range(60)
    ]
    words = generate_text("chain", 200).split()
    texts += [" ".join(words[start : start + 39]) for start in range(0, 150, 5)]
    texts += [generate_text("at the limit", count) for count in (7, 8, 10)] + [
        generate_text("copies", 30)
    ] * 100
    random.Random(1).shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, "same id"),
        (None, texts[5]),
        (None, "no id"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(rare_texts=3, part_shingles=900, max_matches=30)],
    ids=["defaults", "small tiles"],
)
def test_groups_match_brute_force(spark, rows, join):
    assert_same_rows(join.groups(table(spark, rows)), brute_force_clusters(rows))


def test_dedup_keeps_min_id_per_group(spark, rows):
    rows = list(enumerate(text for _, text in rows))
    deduplicated = JaccardJoin(rare_texts=3).keep_one_per_group(table(spark, rows))
    assert_same_rows(
        deduplicated.select("doc_id"),
        {(component,) for _, _, component, _ in brute_force_clusters(rows)},
    )


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(self, tile):
        raise AssertionError("a tile was needed")

    monkeypatch.setattr(JaccardJoin, "_join_tile", fail_if_called)
    words = generate_text("crowd", 300).split()
    texts = [
        " ".join([*words[: n % 300], f"edit{n}", *words[n % 300 + n % 7 % 2 :]])
        for n in range(3000)
    ]
    groups = JaccardJoin().groups(table(spark, enumerate([" ".join(words), *texts])))
    assert_same_rows(groups.select("component_id", "n_links"), [(0, 3000)] * 3001)


def test_small_vocabulary_with_custom_settings(spark):
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices("abcdefg", k=rng.randint(1, 30)))) for i in range(200)
    ]
    join = JaccardJoin(
        shingle_words=2, similarity=0.4, rare_texts=50, part_shingles=300
    )
    assert_same_rows(
        join.groups(table(spark, rows)), brute_force_clusters(rows, 2, Fraction(2, 5))
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (None, "alone"),
    ]
    docs = table(spark, rows).withColumns(
        {name: F.lit(name) for name in ("row", "key", "id", "component_id")}
    )
    deduplicated = JaccardJoin().keep_one_per_group(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, text + " more"), (7, None), (8, None), (None, "alone")]
    assert_same_rows(
        deduplicated, [(*row, "row", "key", "id", "component_id") for row in expected]
    )


def test_empty_table(spark):
    assert JaccardJoin().groups(table(spark, [])).collect() == []


def test_prefix_extends_only_over_low_frequency_shingles():
    hashes = np.arange(100)
    low_freq_node = JaccardJoin()._node(hashes, np.full(100, 2))
    high_freq_node = JaccardJoin()._node(hashes, np.where(hashes < 28, 2, 100_000))
    assert (low_freq_node["prefix"], low_freq_node["matches"]) == (33, 8)
    assert (high_freq_node["prefix"], high_freq_node["matches"]) == (28, 3)
