"""Decode JSON events, `{"eoiId": string, "time": epoch ms}`, from bus records and JSON-lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.strict_json import (
    integer_value,
    is_object,
    parse_object,
    string_value,
)
from surgewatch.schemas import MAX_TIME_MS
from surgewatch.sources.archive import with_file_names

PAYLOAD_FIELDS = "eoiId: variant, time: variant"
ACCEPTED_FILTER = "outcome = 'ok'"
REJECTED_FILTER = "outcome <> 'ok'"

# Fast path for the payload format most producers use. A regex match is much cheaper than JSON parsing.
_SIMPLE_PAYLOAD_PATTERN = (
    r'\A\{"eoiId": ?"([^"\\\x00-\x1f]*)", ?"time": ?([1-9][0-9]{0,17})\}\z'
)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the `payload` bytes of bus records, replacing invalid UTF-8 with U+FFFD."""
    return _decode(records, "payload", "make_valid_utf8(CAST(payload AS string))")


def read_event_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read and decode the non-blank lines (file_name, line_text, ...) of all JSON-lines files under `path`."""
    reader = spark.readStream if streaming else spark.read
    raw_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = with_file_names(raw_df, path).selectExpr("file_name", "value AS line_text")
    return _decode(
        lines.filter(F.col("line_text").rlike(r"[^ \t]")), "line_text", "line_text"
    )


def _decode(df: DataFrame, raw_column: str, text_sql: str) -> DataFrame:
    """Add `outcome` (malformed, bad_id, bad_time or ok), plus `eoi_id` and `time_ms` for accepted rows.

    `text_sql` is a SQL expression for the JSON text in `raw_column`. The raw value is kept only for rejected rows.
    """
    payload = F.col("payload_object")
    is_simple = F.col("is_plain")
    regex_id, regex_time = (
        F.regexp_extract("payload_text", _SIMPLE_PAYLOAD_PATTERN, group)
        for group in (1, 2)
    )
    has_required_fields = payload["eoiId"].isNotNull() & payload["time"].isNotNull()
    fields = F.struct(
        (is_simple | has_required_fields | is_object("payload_text")).alias(
            "is_object"
        ),
        F.when(is_simple, regex_id)
        .otherwise(string_value(payload["eoiId"]))
        .alias("eoi_id"),
        F.when(is_simple, regex_time.cast("bigint"))
        .otherwise(integer_value(payload["time"]))
        .alias("time_ms"),
    )
    outcome_sql = f"""CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN eoi_id IS NULL THEN 'bad_id'
        WHEN time_ms BETWEEN 1 AND {MAX_TIME_MS} THEN 'ok'
        ELSE 'bad_time' END"""
    # The `inline` generator blocks predicate pushdown, which would re-parse the text for each filter on `outcome`.
    return (
        df.withColumn("payload_text", F.expr(f"coalesce({text_sql}, '')"))
        .withColumn("is_plain", F.col("payload_text").rlike(_SIMPLE_PAYLOAD_PATTERN))
        .withColumn(
            "payload_object",
            F.when(~is_simple, parse_object("payload_text", PAYLOAD_FIELDS)),
        )
        .select(*df.columns, F.inline(F.array(fields)))
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumn(raw_column, F.expr(f"if({REJECTED_FILTER}, {raw_column}, NULL)"))
        .selectExpr(
            *df.columns,
            "outcome",
            f"if({ACCEPTED_FILTER}, eoi_id, NULL) AS eoi_id",
            f"if({ACCEPTED_FILTER}, time_ms, NULL) AS time_ms",
        )
    )
