"""Parse rule definitions and breach states from JSON documents of the form `{"<entry>s": [{"<entry>": {...}}]}`.

Entries are deduplicated by ID, keeping the last one in the file with the highest `file_id`. A file with
malformed JSON or a type mismatch is rejected entirely.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.strict_json import (
    is_not_string,
    is_object,
    parse_typed,
    string_value,
)
from surgewatch.operators.controls import with_control_flags
from surgewatch.operators.rules import is_valid
from surgewatch.plans.workspace import checkpoint
from surgewatch.sources.archive import (
    is_restored,
    extract_file_name,
    read_manifest,
    with_file_names,
)

RULE_ENTRY_FIELDS = "id: variant, mapping: array<variant>, levels: array<struct<level: int, count: int, duration: int>>"
CONTROL_ENTRY_FIELDS = "id: variant, breachStart: bigint, breachLevel: int"

# By default, Spark estimates each file's open cost at several megabytes, so a task would read only a few documents.
DOCUMENTS_PER_TASK = 2000


@dataclass(frozen=True)
class ParseResult:
    """Parsed rows and rejected files (file_name, file_text, reason) from a folder of documents."""

    rows: DataFrame
    rejected_files: DataFrame


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row (file_id, file_name, file_text) per file under `path`. Names that sort later count as newer."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    if is_restored(spark, path):
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            read_manifest(spark, path).count() // DOCUMENTS_PER_TASK,
        )
        files = files.select("value", "_metadata").coalesce(n_tasks)
        return with_file_names(files, path).selectExpr(
            "file_id", "file_name", "value AS file_text"
        )
    # The scan skips zero-byte files, so recover them from Spark's input file listing.
    listing = spark.createDataFrame(
        [(uri,) for uri in files.inputFiles()], "uri string"
    )
    contents = files.select(F.col("_metadata.file_path").alias("uri"), "value")
    listing, contents = (
        df.withColumn("uri", F.regexp_replace("uri", ":/+", ":/"))
        for df in (listing, contents)
    )
    joined_df = listing.join(contents, "uri", "full").withColumn(
        "file_name", extract_file_name("uri")
    )
    return joined_df.selectExpr(
        "file_name AS file_id", "file_name", "coalesce(value, '') AS file_text"
    )


def parse_rules(documents: DataFrame, entry: str = "rule") -> ParseResult:
    """Parse rule definitions (rule_id, mapping, levels, valid), with sources and levels sorted."""

    def has_type_mismatch(rule: Column) -> Column:
        return is_not_string(rule["id"]) | F.exists(rule["mapping"], is_not_string)

    entries = _parse_entries(documents, entry, RULE_ENTRY_FIELDS, has_type_mismatch)
    sources = F.array_distinct(
        F.array_compact(F.transform("entry.mapping", string_value))
    )
    levels = F.expr(
        "transform(entry.levels, "
        "l -> named_struct('level_no', l.level, 'event_count', l.count, 'duration_ms', l.duration))"
    )
    definitions = _get_latest_per_rule(
        entries.rows,
        F.sort_array(F.coalesce(sources, F.array())).alias("mapping"),
        F.sort_array(F.coalesce(levels, F.array())).alias("levels"),
    )
    return ParseResult(
        definitions.withColumn("valid", is_valid()), entries.rejected_files
    )


def parse_controls(documents: DataFrame, entry: str = "control") -> ParseResult:
    """Parse breach states (rule_id, breach_start, breach_level, breached, is_first), skipping incomplete entries."""
    entries = _parse_entries(
        documents,
        entry,
        CONTROL_ENTRY_FIELDS,
        lambda control: is_not_string(control["id"]),
    )
    states = _get_latest_per_rule(
        entries.rows.filter(
            "entry.breachStart IS NOT NULL AND entry.breachLevel IS NOT NULL"
        ),
        F.col("entry.breachStart").alias("breach_start"),
        F.col("entry.breachLevel").alias("breach_level"),
    )
    return ParseResult(with_control_flags(states), entries.rejected_files)


def _parse_entries(
    documents: DataFrame,
    entry: str,
    fields: str,
    has_type_mismatch: Callable[[Column], Column],
) -> ParseResult:
    """Explode valid documents into rows (file_id, position, entry, rule_id), skipping entries without an ID."""
    document = parse_typed(
        "file_text", f"`{entry}s`: array<struct<`{entry}`: struct<{fields}>>>"
    )
    rejection_reason = F.when(~is_object("file_text"), "malformed").when(
        F.col("document._mistyped").isNotNull()
        | F.exists("entries", has_type_mismatch),
        "mistyped",
    )
    parsed_df = checkpoint(
        documents.withColumn("document", document)
        .withColumn("entries", F.col("document")[f"{entry}s"][entry])
        .withColumn("reason", rejection_reason)
        .selectExpr(
            "file_id",
            "file_name",
            "if(reason IS NULL, NULL, file_text) AS file_text",
            "reason",
            "entries",
        )
    )
    entries = (
        parsed_df.filter("reason IS NULL")
        .selectExpr("file_id", "posexplode(entries) AS (position, entry)")
        .withColumn("rule_id", string_value(F.col("entry.id")))
        .filter("rule_id IS NOT NULL")
    )
    return ParseResult(
        entries, parsed_df.filter("reason IS NOT NULL").drop("file_id", "entries")
    )


def _get_latest_per_rule(entries: DataFrame, *columns: Column) -> DataFrame:
    latest_entry = F.max_by(F.struct(*columns), F.struct("file_id", "position")).alias(
        "last"
    )
    return entries.groupBy("rule_id").agg(latest_entry).select("rule_id", "last.*")
