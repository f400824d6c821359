"""Tests for the built-in queries and the corpus pipeline, using sample and synthetic corpora."""

import pytest
from duckdb import connect
from pyspark.sql import functions as F

import corpus_pipeline
from surgewatch.llm import queries
from surgewatch.llm.corpus import ENGLISH_TOKENIZER, TABLES, Corpus
from surgewatch.llm.tokens import Tokenizer
from tests.helpers import assert_same_rows, snapshot_files
from tests.llm.prose import generate_text, table, replace_random_words
from tests.llm.test_classifiers import toxic_example

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 51)
# The insults in document 2 are synthetic test data for the toxicity filter.
SYNTHETIC_DOCS = {
    1: generate_text("clean", 200),
    2: generate_text("toxic", 100) + " you idiot, you fool",
    3: generate_text("original", 200),
    4: generate_text("original", 200),
    5: replace_random_words(generate_text("original", 200), 2, 0),
    6: f"{generate_text('first', 100)}<{PASSAGE}>",
    7: f"[{PASSAGE}]{generate_text('second', 100)}",
    8: f"{generate_text('leaking', 100)} {ITEM.upper()}",
    9: generate_text("long", 20_000),
    10: None,
    11: "",
    None: generate_text("no id", 30),
}
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spans",
    "leaks",
    "toxicity",
    "n_tokens",
    "length_before",
    "a.b",
)


@pytest.mark.parametrize("name", ["near_duplicate_groups", "url_verdicts"])
def test_query_matches_reference_sql(spark, larger_dir, name):
    connection = connect()
    for view in TABLES:
        connection.read_parquet(f"{larger_dir}/{view}.parquet").create_view(view)
    assert_same_rows(
        getattr(queries, name)(spark, larger_dir),
        connection.sql(queries.get_reference_sql(name)).fetchall(),
    )


def test_quality_classifier_recall_on_held_out_documents(spark, larger_dir):
    scored = queries.quality_scores(spark, larger_dir).join(
        Corpus(spark, larger_dir).table("labels"), "doc_id"
    )
    recalls = (
        scored.filter("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.85 for _, recall in recalls)


def test_reports_all_verbatim_benchmark_leaks(spark, larger_dir):
    corpus = Corpus(spark, larger_dir)
    items = [row.text for row in corpus.table("benchmark").collect()]
    verbatim_ids = {
        row.doc_id
        for row in corpus.table("documents").collect()
        if any(item in row.text for item in items)
    }
    reported_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, larger_dir)
        .filter("contaminated")
        .collect()
    }
    assert verbatim_ids and verbatim_ids <= reported_ids


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    examples = {n: toxic_example(n) for n in range(100, 400)}
    texts = [
        *SYNTHETIC_DOCS.items(),
        (1, SYNTHETIC_DOCS[1]),
        *((doc_id, example[0]) for doc_id, example in examples.items()),
    ]
    tables = {
        "documents": [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in texts
        ],
        "labels": [(doc_id, 1, example[-1]) for doc_id, example in examples.items()],
        "benchmark": [(1, ITEM)],
    }
    for name, rows in tables.items():
        table(spark, rows, TABLES[name]).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_filters_expected_documents_per_stage_and_is_idempotent(
    spark, folder, tmp_path
):
    plan = corpus_pipeline.run(spark, folder, str(tmp_path))

    def read_synthetic_docs(stage):
        return spark.read.parquet(f"{tmp_path}/{stage}").filter(
            "coalesce(doc_id, 0) < 100"
        )

    remaining_ids = [*SYNTHETIC_DOCS, 1]
    for (stage, _), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], [[2], [1, 4, 5], [], [8]], strict=True
    ):
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert (
            read_synthetic_docs(stage).dtypes
            == Corpus(spark, folder).table("documents").dtypes
        )
        assert_same_rows(
            read_synthetic_docs(stage).select("doc_id"),
            [(doc_id,) for doc_id in remaining_ids],
        )

    texts = {
        doc_id: SYNTHETIC_DOCS[doc_id] and SYNTHETIC_DOCS[doc_id].replace(PASSAGE, "")
        for doc_id in remaining_ids
    }
    clean_docs = read_synthetic_docs("benchmark_decontamination").select(
        "doc_id", "text", "n_chars"
    )
    assert_same_rows(
        clean_docs,
        [(doc_id, text, text and len(text) or None) for doc_id, text in texts.items()],
    )
    tokenizer = Tokenizer(ENGLISH_TOKENIZER)
    token_counts = read_synthetic_docs("packing").groupBy("doc_id").sum("n_tokens")
    assert_same_rows(
        token_counts,
        [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in texts.items()],
    )

    files_before = snapshot_files(tmp_path)
    assert_same_rows(corpus_pipeline.run(spark, folder, str(tmp_path)), plan)
    assert snapshot_files(tmp_path) == files_before


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_conflicting_columns_and_empty_input(spark, folder, name, stage):
    rows = [(1, SYNTHETIC_DOCS[1], "en", "web", 7), (None, None, None, None, None)]
    docs = table(spark, rows, TABLES["documents"]).withColumns(
        {column: F.lit(column) for column in CONFLICTING_COLUMNS}
    )
    assert stage(spark, docs.limit(0), folder).collect() == []
    result = stage(spark, docs, folder)
    if name == "packing":
        assert_same_rows(result.select("doc_id", "batch_id"), [(1, 0), (None, None)])
    else:
        assert result.columns == docs.columns
        assert_same_rows(result, docs)
