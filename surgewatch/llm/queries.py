"""Queries that apply the operators to the full tables of a `Corpus`."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.corpus import ENGLISH_TOKENIZER, Corpus
from surgewatch.llm.decontamination import Decontaminator
from surgewatch.llm.frames import utf8_bytes
from surgewatch.llm.jaccard import JaccardJoin
from surgewatch.llm.packing import LengthBucketPacker
from surgewatch.llm.suffix_dedup import (
    SuffixDedup,
    remove_spans,
    count_removed_bytes,
    total_length,
)
from surgewatch.llm.tokens import Tokenizer
from surgewatch.llm.toxicity import MAX_PROBABILITY
from surgewatch.llm.url_filter import ALLOW, BLOCK, create_url_rules, with_verdicts
from surgewatch.llm.warc import WarcArchive
from surgewatch.plans.workspace import create_temp_path

MIN_QUALITY_SCORE = 0.3
MIN_PASSAGE_WORDS = 51

# URL filtering rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bucket, batch and slot assigned to each sequence of each document."""
    docs = Corpus(spark, sf_dir).table("documents")
    return LengthBucketPacker().plan(
        docs.withColumn("n_tokens", Tokenizer(ENGLISH_TOKENIZER).count("text"))
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance to them."""
    corpus = Corpus(spark, sf_dir)
    return (
        Decontaminator()
        .with_leaks(corpus.table("documents"), corpus.table("benchmark"))
        .selectExpr(
            "doc_id",
            "size(leaks) > 0 AS contaminated",
            "size(leaks) AS n_items",
            "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
            "array_min(leaks.distance) AS least_edits",
        )
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and link count."""
    return JaccardJoin().groups(Corpus(spark, sf_dir).table("documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the index and return their record metadata."""
    pages = Corpus(spark, sf_dir).table("pages")
    archive = WarcArchive(spark, create_temp_path(spark, "archive"))
    archive.write(pages)
    return archive.fetch(pages).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the 20% held-out split."""
    corpus = Corpus(spark, sf_dir)
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )
    scored = corpus.quality_classifier(
        corpus.table("labels").filter(~is_held_out)
    ).with_scores(corpus.table("documents"))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplication statistics and the SHA-256 of its deduplicated bytes.

    A repeated passage of over 50 words often falls below the byte threshold for removal. The last two columns
    report all such passages, whether or not they were removed.
    """
    text_bytes = utf8_bytes("text")
    byte_spans = F.col("repeated_spans")
    word_spans = F.col("repeated_words")
    return (
        SuffixDedup()
        .with_byte_and_word_spans(
            Corpus(spark, sf_dir).table("documents"), MIN_PASSAGE_WORDS
        )
        .select(
            "doc_id",
            F.octet_length(text_bytes).cast("long").alias("n_bytes"),
            count_removed_bytes(byte_spans).alias("n_removed"),
            F.size(byte_spans).cast("long").alias("n_spans"),
            F.sha2(remove_spans(text_bytes, byte_spans), 256).alias("kept_sha256"),
            total_length(word_spans).alias("n_repeated_words"),
            (F.size(word_spans) > 0).alias("has_repeated_passage"),
        )
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host and path, the rule from `URL_RULES` that applies, and the verdict."""
    verdicts = with_verdicts(
        Corpus(spark, sf_dir).table("pages"), create_url_rules(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category, and whether it is rejected as toxic."""
    corpus = Corpus(spark, sf_dir)
    chain = corpus.toxicity_chain(corpus.table("labels"))
    probabilities = (
        F.col("toxicity")[category].alias(f"p_{category}") for category in chain.links
    )
    is_toxic = F.col("toxicity.toxic") > MAX_PROBABILITY
    return chain.with_scores(corpus.table("documents")).select(
        "doc_id", is_toxic.alias("toxic"), *probabilities
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL that defines the expected output of query `name`; it is not built to scale."""
    return (resources.files("surgewatch.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
