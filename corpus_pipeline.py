"""Build a training batch plan from raw documents: toxicity filtering, two dedup passes, decontamination and packing.

Run with `spark-submit corpus_pipeline.py CORPUS OUTPUT`, where CORPUS is a directory with the layout described in
`surgewatch.llm.corpus`. Every stage takes (spark, docs, sf_dir), and all but the last preserve the input columns.
Stages accept nulls in any column, very long texts and extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.corpus import ENGLISH_TOKENIZER, Corpus
from surgewatch.llm.decontamination import Decontaminator
from surgewatch.llm.frames import unique_column_name
from surgewatch.llm.jaccard import JaccardJoin
from surgewatch.llm.packing import LengthBucketPacker
from surgewatch.llm.suffix_dedup import SuffixDedup
from surgewatch.llm.tokens import Tokenizer
from surgewatch.plans.workspace import create_temp_path
from surgewatch.session import build_session
from surgewatch.sinks.folders import exists, write_once

# Fifty words of prose take about 300 bytes, so this threshold catches 50-word passages even when the words are short.
REPEATED_PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier chain fitted on the corpus labels. Duplicate rows get the same result."""
    corpus = Corpus(spark, sf_dir)
    return corpus.toxicity_chain(corpus.table("labels")).keep_harmless(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates. Null and empty texts are kept."""
    return JaccardJoin().keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and update `n_chars`. Fully repeated documents are dropped."""
    original_length_col = unique_column_name(docs, "length_before")
    deduped = SuffixDedup(REPEATED_PASSAGE_BYTES).remove(
        docs.withColumn(original_length_col, F.length("text"))
    )
    n_chars = F.when(
        F.length("text") < F.col(original_length_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return deduped.withColumn("n_chars", n_chars).drop(original_length_col)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark. Null and empty texts are kept."""
    return Decontaminator().keep_clean(docs, Corpus(spark, sf_dir).table("benchmark"))


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a length-bucketed batch. Null and empty texts get a row with no batch."""
    return LengthBucketPacker().plan(
        docs.withColumn("n_tokens", Tokenizer(ENGLISH_TOKENIZER).count("text"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the batch plan.

    Each stage writes Parquet to `<output_dir>/<stage>`, which the next stage reads. A rerun with the same
    `output_dir` resumes after the last completed stage. It defaults to a new directory on shared cluster storage.
    """
    output_dir = output_dir or create_temp_path(spark, "pipeline")
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        if not exists(spark, f"{output_dir}/{name}"):
            write_once(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
