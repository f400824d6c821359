"""Corpus tables, and the models and settings used to prepare the corpus."""

from pyspark.sql import DataFrame, SparkSession

from surgewatch.llm.quality import QualityClassifier
from surgewatch.llm.sample import collect_labelled_sample
from surgewatch.llm.toxicity import SEED_WORDS, ToxicityChain, with_seed_categories

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

# Vocabulary file names, resolved relative to TOKENIZER_DIR.
ENGLISH_TOKENIZER = "byte_bpe_50k.tiktoken"
MULTILINGUAL_TOKENIZER = "byte_bpe_multi_50k.tiktoken"

# Maximum number of labelled documents used to fit each classifier.
QUALITY_SAMPLE_ROWS = 4000
TOXICITY_SAMPLE_ROWS = 8000


class Corpus:
    """A corpus whose `TABLES` are stored at `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def quality_classifier(self, labels_df: DataFrame) -> QualityClassifier:
        """Fit a quality classifier on a sample of the documents labelled in `labels_df`."""
        sample = collect_labelled_sample(
            self.table("documents"),
            labels_df,
            ["quality"],
            max_rows=QUALITY_SAMPLE_ROWS,
        )
        return QualityClassifier.fit(sample)

    def toxicity_chain(self, labels_df: DataFrame) -> ToxicityChain:
        """Fit a classifier chain on the seed-word categories, followed by the annotated `toxic` label."""
        sample = collect_labelled_sample(
            self.table("documents"), labels_df, ["toxic"], max_rows=TOXICITY_SAMPLE_ROWS
        )
        return ToxicityChain.fit(with_seed_categories(sample), [*SEED_WORDS, "toxic"])
