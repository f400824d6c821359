"""Restore files from archive tables so that the file readers can load them.

Spark chooses its own output file names, and file systems limit name length. Each file is therefore restored as
a folder of part files under a short key, and a manifest maps each key to the original file name. Large files
are written and read by multiple tasks.

Documents are small and numerous, so the overhead of a folder, a checksum file and a commit for each far exceeds
the cost of its text. On a mounted file system, tasks instead write each document as a plain file named by its key.
"""

import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from surgewatch.plans.workspace import resolve_hadoop_path
from surgewatch.sinks.folders import exists, staged

# Documents are hash-partitioned into this many folders, which Spark lists in parallel.
DOCUMENT_BUCKETS = 40

_MANIFEST = "_manifest/names"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def is_restored(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains restored files."""
    return exists(spark, f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the key (`archived`) and original `file_name` of each restored file in a folder."""
    return spark.read.schema("archived string, file_name string").parquet(
        f"{folder}/{_MANIFEST}"
    )


def extract_file_name(uri_column: str) -> Column:
    """Extract and URL-decode the last path segment of a URI column."""
    return F.expr(
        f"url_decode(replace(substring_index({uri_column}, '/', -1), '+', '%2B'))"
    )


def with_file_names(df: DataFrame, folder: str) -> DataFrame:
    """Add `file_name` and `file_id` to text read directly from `folder`. The ID sorts older documents first."""
    if not is_restored(df.sparkSession, folder):
        return df.withColumns(
            dict.fromkeys(
                ("file_id", "file_name"), extract_file_name("_metadata.file_path")
            )
        )
    manifest = read_manifest(df.sparkSession, folder)
    keyed_df = df.withColumn(
        "archived",
        F.regexp_extract("_metadata.file_path", "/archived=([^/]*)(/[^/]*)?$", 1),
    )
    return keyed_df.join(manifest, "archived", "left").withColumnRenamed(
        "archived", "file_id"
    )


def restore_line_files(lines: DataFrame, folder: str) -> str:
    """Write rows (line_id, file_name, line_text) as line-delimited files under `folder` and return its path."""
    # Readers strip a BOM at the start of a part file. Preserve it by prepending a blank line, which they ignore.
    has_bom = F.col("line_text").startswith(_BYTE_ORDER_MARK)
    text = F.concat(F.when(has_bom, "\n").otherwise(""), "line_text")
    keyed_df = lines.withColumn(
        "archived", F.concat(F.lit("f"), F.sha2("file_name", 256).substr(1, 32))
    )
    # Rebalancing keeps a small file in one task while still splitting a large one.
    sorted_df = keyed_df.hint("rebalance", "archived").sortWithinPartitions(
        "archived", "line_id"
    )
    with staged(lines.sparkSession, folder) as staging_path:
        sorted_df.select(text, "archived").write.partitionBy("archived").text(
            staging_path
        )
        _write_manifest(keyed_df, staging_path)
    return folder


def restore_documents(documents: DataFrame, folder: str) -> str:
    """Write one file per row (file_id, file_name, file_text) under `folder` and return the folder path."""
    sort_key_sql = (
        f"concat('f', lpad(string(CAST(file_id AS decimal(20)) + {2**63}), 20, '0'))"
    )
    keyed_df = documents.withColumn("archived", F.expr(sort_key_sql))
    spark = documents.sparkSession
    bucket_sql = f"pmod(hash(file_id), {DOCUMENT_BUCKETS}) AS shelf"
    files = keyed_df.selectExpr(
        "coalesce(file_text, '') AS text", bucket_sql, "archived"
    )
    files = files.repartition(spark.sparkContext.defaultParallelism, "archived")
    with staged(spark, folder) as staging_path:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        uri = fs.makeQualified(hadoop_path).toUri()
        if uri.getScheme() == "file":
            _write_plain_files(files, uri.getPath())
        else:
            files.write.partitionBy("shelf", "archived").text(staging_path)
        _write_manifest(keyed_df, staging_path)
    return folder


def _write_plain_files(files: DataFrame, root: str) -> None:
    """Write one file per row (text, shelf, archived), byte-identical to the output of Spark's text writer."""

    def write_partition(rows: Iterable[Row]) -> None:
        # Use a hidden temp file, which readers skip, so an interrupted task attempt cannot corrupt another's output.
        temp_name = f".{uuid.uuid4().hex}"
        for data, bucket_id, key in rows:
            temp_path = Path(root, f"shelf={bucket_id}", temp_name)
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path.write_bytes(data + b"\n")
            temp_path.replace(temp_path.with_name(f"archived={key}"))

    files.withColumn("text", F.col("text").cast("binary")).foreachPartition(
        write_partition
    )


def _write_manifest(keyed_df: DataFrame, folder: str) -> None:
    keyed_df.select("archived", "file_name").distinct().write.parquet(
        f"{folder}/{_MANIFEST}"
    )
