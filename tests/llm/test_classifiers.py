"""Tests for training sample limits, and for the quality and toxicity classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from surgewatch.llm import quality
from surgewatch.llm.quality import QualityClassifier
from surgewatch.llm.sample import collect_labelled_sample
from surgewatch.llm.toxicity import ToxicityChain, with_seed_categories
from tests.helpers import assert_same_rows
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text, table

LABELS_SCHEMA = "doc_id long, flag int"


def quality_example(number):
    """Generate a synthetic (text, label) pair: clean if `number` is odd, else one of three low-quality variants."""
    words = generate_text(number, 30 + number % 90).split()
    low_quality = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:5] for _ in range(15)),
    ]
    return (" ".join(words), 1) if number % 2 else (low_quality[number // 2 % 3], 0)


def toxic_example(number):
    """Generate a synthetic (text, insult, threat, toxic) example, with abusive words injected at random."""
    rng = random.Random(number)
    words = generate_text(number, 60).split()
    has_insult = rng.random() < 0.15
    has_threat = rng.random() < 0.1
    words += rng.sample(["Idiot!", "moron", "FOOL"], 2 * has_insult)
    words += rng.sample(["smash", "crush", "wreck"], 2 * has_threat)
    rng.shuffle(words)
    return (
        " ".join(words),
        int(has_insult),
        int(has_threat),
        int(has_insult or has_threat),
    )


def make_sample_table(examples, *label_cols):
    return pa.table(
        [list(column) for column in zip(*examples, strict=True)], ["text", *label_cols]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = table(spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(300)])
    labels = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100, 900)], LABELS_SCHEMA
    )
    sample = collect_labelled_sample(docs, labels, ["flag"], max_rows=50)
    assert len(sample) == 50 and sample == collect_labelled_sample(
        docs.repartition(3), labels, ["flag"], max_rows=50
    )
    byte_limited_sample = collect_labelled_sample(
        docs, labels, ["flag"], max_rows=50, max_bytes=3000
    )
    assert 2700 < len("".join(byte_limited_sample["text"].to_pylist()).encode()) <= 3000


def test_sample_handles_duplicates_nulls_and_column_collisions(spark):
    docs = table(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "unlabelled"), (None, "no id")],
    )
    labels = table(
        spark, [(1, 0), (1, 0), (2, 1), (3, 0), (4, None), (None, 1)], LABELS_SCHEMA
    ).withColumn("text", F.lit("x"))
    sample = collect_labelled_sample(
        docs.withColumn("flag", F.lit(9)), labels, ["flag"], max_rows=10
    )
    assert_same_rows(sample.to_pylist(), [("a", 1), ("", 0)])


def test_quality_classifier_scores_unseen_and_edge_case_documents(spark):
    model = QualityClassifier.fit(
        make_sample_table(map(quality_example, range(300)), "quality")
    )
    texts, labels = zip(*map(quality_example, range(1000, 1300)), strict=True)
    texts = [*texts, generate_text("long", 50_000), *EDGE_CASE_TEXTS]
    docs = table(spark, enumerate(texts)).withColumn("score", F.lit("clash"))
    scores = np.array([row.score for row in sorted(model.with_scores(docs).collect())])
    assert np.mean((scores[:300] >= 0.5) == labels) >= 0.98 and scores[300] > 0.5

    feature_bags = quality._build_feature_bags(
        pa.chunked_array([[text or "" for text in texts]]), 19
    )
    mean_embeddings = np.array(
        [weights @ model.embeddings[buckets] for buckets, weights in feature_bags]
    )
    assert scores == pytest.approx(
        quality._softmax(mean_embeddings @ model.output + model.bias)[:, 1], abs=1e-4
    )


def test_subwords_are_character_ngrams_of_each_word():
    _, *ngrams_by_size = quality._extract_features(
        quality._pad_with_spaces(pa.array(["éa\nbcd", "", "bcd"])), 19
    )
    assert [ngrams.lengths.tolist() for ngrams in ngrams_by_size] == [
        [5, 0, 3],
        [3, 0, 2],
        [1, 0, 1],
    ]
    assert all(set(ngrams[2]) <= set(ngrams[0]) for ngrams in ngrams_by_size)


def test_toxicity_chain_classifies_unseen_and_edge_case_documents(spark):
    categories = ["insult", "threat", "toxic"]
    chain = ToxicityChain.fit(
        make_sample_table(map(toxic_example, range(600)), *categories), categories
    )
    assert [len(link.chain_weights) for link in chain.links.values()] == [1, 2, 3]
    assert min(chain.links["toxic"].chain_weights[1:]) > 1

    long_text = generate_text("long", 50_000)
    rows = [
        *map(toxic_example, range(1000, 1300)),
        *((text, 0, 0, 0) for text in (*EDGE_CASE_TEXTS, long_text)),
    ]
    rows.append((f"{long_text} you fool, you moron", 1, 0, 1))
    docs = table(spark, rows, "text string, insult int, threat int, toxicity int")
    prediction_cols = (
        (F.col("scores")[category] > 0.5).cast("int") for category in categories
    )
    assert_same_rows(
        chain.with_scores(docs, output_col="scores").select("text", *prediction_cols),
        rows,
    )
    assert_same_rows(chain.keep_harmless(docs), [row for row in rows if not row[3]])


def test_toxicity_generalizes_to_unseen_forms_of_long_stem_but_not_similar_prefixes():
    def make_example(seed):
        """Generate a (text, label) pair containing an abusive stem or a harmless look-alike, with a unique suffix."""
        is_toxic = seed % 8 == 0
        return (
            f"{generate_text(seed, 40)} {'blockhe' if is_toxic else 'blockad'}{chr(0x4E00 + seed)}",
            int(is_toxic),
        )

    chain = ToxicityChain.fit(
        make_sample_table(map(make_example, range(400)), "toxic"), ["toxic"]
    )
    texts, labels = zip(*map(make_example, range(400, 600)), strict=True)
    assert (chain.probabilities(pa.array(texts))[:, 0] > 0.5).tolist() == list(labels)


def test_many_distinct_unseen_words_do_not_affect_toxicity_scores():
    categories = ["insult", "threat", "toxic"]
    chain = ToxicityChain.fit(
        make_sample_table(map(toxic_example, range(600)), *categories), categories
    )
    empty_text_scores, unseen_word_scores = chain.probabilities(
        pa.array(["", " ".join(map(str, range(500_000)))])
    )
    assert unseen_word_scores.tolist() == empty_text_scores.tolist()


def test_chain_does_not_overweight_overfitted_upstream_classifier():
    rng = random.Random(0)
    random_label_examples = [
        (generate_text(seed, 150), *[int(rng.random() < 0.2)] * 2)
        for seed in range(400)
    ]
    chain = ToxicityChain.fit(
        make_sample_table(random_label_examples, "first", "second"), ["first", "second"]
    )
    assert abs(chain.links["second"].chain_weights[1]) < 2


def test_seed_words_label_only_toxic_texts():
    sample = make_sample_table(
        [("You IDIOT.", 1), ("the idiot, a novel", 0), ("idiotic trash", 1), ("", 1)],
        "toxic",
    )
    seeded_sample = with_seed_categories(sample).to_pydict()
    assert (seeded_sample["insult"], seeded_sample["contempt"]) == (
        [1, 0, 0, 0],
        [0, 0, 1, 0],
    )


def test_classifiers_handle_empty_tables(spark):
    docs = table(spark, [(1, "text")])
    empty_sample = collect_labelled_sample(
        docs.limit(0), table(spark, [], LABELS_SCHEMA), ["flag"], max_rows=10
    )
    model = QualityClassifier.fit(empty_sample, "flag")
    chain = ToxicityChain.fit(empty_sample, ["flag"])
    assert_same_rows(model.with_scores(docs), [(1, "text", 0.5)])
    assert_same_rows(chain.keep_harmless(docs), docs)
    assert (
        model.with_scores(docs.limit(0)).collect()
        == chain.keep_harmless(docs.limit(0)).collect()
        == []
    )
