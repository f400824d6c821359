"""Check token counts against direct encoding, and ledger totals against a full recomputation."""

import os
import random
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surgewatch.llm import token_ledger
from surgewatch.llm.corpus import ENGLISH_TOKENIZER, MULTILINGUAL_TOKENIZER
from surgewatch.llm.frames import broadcast_object
from surgewatch.llm.token_ledger import (
    TokenLedger,
    deletes,
    count_document_tokens,
    build_insert_deltas,
    build_update_deltas,
)
from surgewatch.llm.tokens import Tokenizer
from tests.helpers import assert_same_rows, snapshot_files
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text, table

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files"
)

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
CHANGES_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"


def reference_token_counts(rows, tokenizer):
    doc_counts = Counter()
    token_counts = Counter()
    byte_counts = Counter()
    for _, text, *group in rows:
        doc_counts[*group] += 1
        token_counts[*group] += len(tokenizer.encode(text or ""))
        byte_counts[*group] += len((text or "").encode())
    return [
        (
            *group,
            tokenizer.version,
            doc_counts[group],
            token_counts[group],
            byte_counts[group],
        )
        for group in doc_counts
    ]


@pytest.mark.parametrize(
    "name", [ENGLISH_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_ids_and_counts_match_direct_encoding(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\xa0",
        "\N{LINE SEPARATOR}",
        "\x1f",
        "a",
        "é",
        "'s",
        "'",
        "1",
        "!",
    ]
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text("long", 40_000)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    tokenizer = Tokenizer(name)
    result = (
        table(spark, enumerate(texts))
        .coalesce(1)
        .select("text", tokenizer.ids("text"), tokenizer.count("text"))
    )
    assert_same_rows(
        result,
        [(text, ids := tokenizer.encode(text or ""), len(ids)) for text in texts],
    )


def test_broadcast_tokenizer_works_without_library_installed(spark):
    tokenizer = Tokenizer(ENGLISH_TOKENIZER)
    broadcast = broadcast_object(spark, tokenizer)
    script = f"import pickle; print(pickle.load(open({broadcast._path!r}, 'rb')).encode('one two'))"
    stdout = subprocess.check_output([sys.executable, "-I", "-c", script], text=True)
    assert stdout == f"{tokenizer.encode('one two')}\n"


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    old_tokenizer = Tokenizer(ENGLISH_TOKENIZER)
    new_tokenizer = Tokenizer(MULTILINGUAL_TOKENIZER)
    ledger = TokenLedger(spark, str(tmp_path))
    unchanged = [(None, text, None, "en") for text in EDGE_CASE_TEXTS] + [
        (1, "twice", "web", None)
    ] * 2
    deleted = [
        (2, generate_text(2, 50), "spam", "en"),
        (3, generate_text(3, 9), "web", None),
    ]
    before = [(4, generate_text(4, 60), "web", "de")]
    after = [(4, generate_text(4, 40), "web", "fr")]

    def count_tokens(rows, tokenizer):
        return count_document_tokens(
            table(spark, rows, DOCS_SCHEMA)
            .coalesce(1)
            .withColumn("n_tokens", F.lit("clash")),
            tokenizer,
        )

    assert ledger.totals().collect() == []
    assert ledger.commit("empty", build_insert_deltas(count_tokens([], old_tokenizer)))
    assert ledger.commit(
        "load",
        build_insert_deltas(count_tokens(unchanged + deleted + before, old_tokenizer)),
    )
    assert_same_rows(
        ledger.totals(),
        reference_token_counts(unchanged + deleted + before, old_tokenizer),
    )
    assert ledger.commit("purge/1", deletes(count_tokens(deleted, old_tokenizer)))
    assert ledger.commit(
        "edit",
        build_update_deltas(
            count_tokens(before, old_tokenizer), count_tokens(after, new_tokenizer)
        ),
    )
    assert_same_rows(
        ledger.totals(),
        reference_token_counts(unchanged, old_tokenizer)
        + reference_token_counts(after, new_tokenizer),
    )


def test_replayed_and_rejected_batches_leave_ledger_unchanged(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    changes = table(spark, [("web", "en", "v1", 1, 10, None)], CHANGES_SCHEMA)
    assert ledger.commit("a", changes) and ledger.commit("b", changes)
    files_before = snapshot_files(tmp_path)
    assert not ledger.commit("a", changes)
    with pytest.raises(ValueError, match="other changes"):
        ledger.commit("a", deletes(changes))
    with pytest.raises(ValueError, match="never inserted"):
        ledger.commit("c", deletes(changes.withColumn("lang", F.lit("de"))))
    assert snapshot_files(tmp_path) == files_before
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 2, 20, 0)])


def test_retry_after_partial_commit_applies_batch_exactly_once(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    changes = table(spark, [("web", "en", "v1", 1, 10, 40)], CHANGES_SCHEMA)
    original_write_text = token_ledger.write_text

    def fail_on_version_write(spark, path, text):
        if "/versions/" in path:
            raise OSError("lost")
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(token_ledger, "write_text", fail_on_version_write)
        ledger.commit("a", changes)
    assert (
        ledger.commit("b", changes)
        and ledger.commit("a", changes)
        and not ledger.commit("a", changes)
    )
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 2, 20, 80)])
