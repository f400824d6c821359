"""Load and validate the inputs: raw events, rules and controls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.operators import controls
from surgewatch.plans.workspace import create_temp_path
from surgewatch.sinks.reports import write_report, report_invalid_rules
from surgewatch.sources.archive import restore_documents, restore_line_files
from surgewatch.sources.documents import parse_controls, parse_rules, read_documents
from surgewatch.sources.events import decode_records
from surgewatch.sources.warehouse import Warehouse
from surgewatch.streaming.ingest import ingest_files


def decode_bus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw bus payloads into events, with a rejection reason for each invalid record."""
    decoded = decode_records(Warehouse(spark, data_dir).table("bus_records"))
    return decoded.select("record_no", "outcome", "eoi_id", "time_ms")


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON Lines event files, quarantine invalid lines, and return per-file statistics."""
    temp_dir = create_temp_path(spark, "ingest-files")
    input_path = restore_line_files(
        Warehouse(spark, data_dir).table("event_lines"), f"{temp_dir}/files"
    )
    landing = ingest_files(spark, input_path, f"{temp_dir}/output")
    lines = landing.events.read().unionByName(
        landing.quarantine.read(), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        F.count("time_ms").alias("accepted"),
        F.count("outcome").alias("rejected"),
        F.count_distinct("eoi_id").alias("sources"),
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
    )


def rule_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid stored rule's sources and levels, and report the invalid rules."""
    rules = Warehouse(spark, data_dir).rules
    report_invalid_rules(rules, create_temp_path(spark, "rule-definitions"))
    return rules.definitions()


def file_rule_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the draft rules from their JSON files, keeping the last definition for each ID."""
    temp_dir = create_temp_path(spark, "rule-files")
    input_path = restore_documents(
        Warehouse(spark, data_dir).table("definition_files"), f"{temp_dir}/files"
    )
    parsed = parse_rules(read_documents(spark, input_path))
    write_report(parsed.rejected_files, temp_dir, "rejected_rule_files")
    return parsed.rows


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List validation errors for stored rules that are excluded from detection or can never fire."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.rules.faults(warehouse.table("stored_rules"))


def rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source to its rule, and count the valid rules that reference it."""
    return Warehouse(spark, data_dir).rules.ownership()


def active_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each rule's open breach and its highest level from the control tables."""
    return Warehouse(spark, data_dir).active_controls().drop("created_at")


def file_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each rule's breach state from the JSON control files, keeping the last entry for each ID."""
    temp_dir = create_temp_path(spark, "control-files")
    input_path = restore_documents(
        Warehouse(spark, data_dir).table("control_files"), f"{temp_dir}/files"
    )
    parsed = parse_controls(read_documents(spark, input_path))
    write_report(parsed.rejected_files, temp_dir, "rejected_control_files")
    return parsed.rows


def remaining_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the levels that each rule has not reached yet, given its open breach."""
    warehouse = Warehouse(spark, data_dir)
    return controls.remaining_levels(warehouse.rules, warehouse.active_controls())
