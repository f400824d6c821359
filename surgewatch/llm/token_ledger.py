"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

All measures are additive, so a batch of deltas can be applied without rescanning the corpus. Deltas are
pre-aggregated before the shuffle, so even a source with a third of all rows does not cause skew.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.frames import saved, utf8_bytes
from surgewatch.llm.tokens import Tokenizer
from surgewatch.sinks.folders import (
    format_batch_name,
    find_last_path_number,
    read_text,
    have_same_rows,
    staged,
    write_text,
)

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"


def count_document_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `KEYS` and full-text `MEASURES` for each input row. Other columns are ignored.

    Null text counts as an empty document. A null source or language is a valid grouping key.
    """
    return docs.select(
        id_col,
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(tokenizer.version).alias("tokenizer"),
        F.lit(1).cast("long").alias("n_docs"),
        tokenizer.count(text_col).alias("n_tokens"),
        F.octet_length(utf8_bytes(text_col)).cast("long").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add the output of `count_document_tokens`. Rows are not deduplicated."""
    return counts.select(*KEYS, *MEASURES)


def deletes(counts: DataFrame) -> DataFrame:
    """Return deltas that retract previously added `count_document_tokens` rows."""
    return counts.select(
        *KEYS, *((-F.col(measure)).alias(measure) for measure in MEASURES)
    )


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace `before` with `after`, e.g. when texts are edited, relabelled or retokenized."""
    return deletes(before).unionByName(build_insert_deltas(after))


@dataclass(frozen=True)
class TokenLedger:
    """Versioned token totals stored in a directory. Requires a single writer at a time and atomic renames.

    `versions/<n>` is published atomically and holds the totals after the n-th batch, along with that batch's name
    and net deltas. `attempts/<batch name digest>` records the version a batch last attempted to commit. A commit
    therefore reads one version instead of the full history, and a failure at any point leaves the totals unchanged.
    """

    spark: SparkSession
    path: str

    def totals(self) -> DataFrame:
        """Return the `KEYS` and `MEASURES` of every group that has documents. Empty before the first commit."""
        return self._part(find_last_path_number(self.spark, self._folder), "totals")

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply `deltas` idempotently. Return True if applied, or False if `batch_id` was already committed.

        Null measures count as 0, and empty batches are committed too. Raise ValueError without modifying the
        ledger if a batch id is reused with different deltas, or if deletes exceed a group's totals.
        """
        net_deltas = saved(_sum_deltas(deltas), "net-changes")
        if version := self._version_of(batch_id):
            if not have_same_rows(net_deltas, self._part(version, "changes")):
                raise ValueError(f"batch {batch_id!r} was committed with other changes")
            return False

        totals = _sum_deltas(self.totals().unionByName(net_deltas))
        if invalid_row := totals.filter(
            f"n_docs = 0 OR least({', '.join(MEASURES)}) < 0"
        ).first():
            raise ValueError(
                f"batch {batch_id!r} deletes what was never inserted: {invalid_row}"
            )
        version = find_last_path_number(self.spark, self._folder) + 1
        attempt_path = partial(self._attempt, batch_id)
        with staged(
            self.spark,
            attempt_path(find_last_path_number(self.spark, attempt_path) + 1),
        ) as staging_file:
            write_text(self.spark, staging_file, str(version))
        with staged(self.spark, self._folder(version)) as staging_dir:
            totals.write.parquet(f"{staging_dir}/totals")
            net_deltas.write.parquet(f"{staging_dir}/changes")
            write_text(self.spark, f"{staging_dir}/batch.txt", batch_id)
        return True

    def _version_of(self, batch_id: str) -> int | None:
        last_attempt = find_last_path_number(
            self.spark, partial(self._attempt, batch_id)
        )
        if not last_attempt:
            return None
        version = int(read_text(self.spark, self._attempt(batch_id, last_attempt)))
        if version > find_last_path_number(self.spark, self._folder):
            return None
        return (
            version
            if read_text(self.spark, f"{self._folder(version)}/batch.txt") == batch_id
            else None
        )

    def _part(self, version: int, dataset: str) -> DataFrame:
        paths = [f"{self._folder(version)}/{dataset}"] if version else []
        return self.spark.read.schema(_SCHEMA).parquet(*paths)

    def _folder(self, version: int) -> str:
        return f"{self.path}/versions/{format_batch_name(version)}"

    def _attempt(self, batch_id: str, attempt: int) -> str:
        return f"{self.path}/attempts/{hashlib.sha256(batch_id.encode()).hexdigest()}/{attempt}"


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = (
        F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias(measure)
        for measure in MEASURES
    )
    return (
        deltas.groupBy(*KEYS)
        .agg(*sums)
        .filter(" OR ".join(f"{measure} <> 0" for measure in MEASURES))
    )
