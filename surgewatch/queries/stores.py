"""Maintain and audit the rule store and the control store."""

from pyspark.sql import DataFrame, SparkSession

from surgewatch.jobs.closing import apply_closure_requests
from surgewatch.jobs.control_log import apply_control_log, get_open_levels
from surgewatch.operators import control_reports, rule_review
from surgewatch.plans.workspace import create_temp_path
from surgewatch.sinks.control_store import ControlStore
from surgewatch.sinks.rule_store import (
    RuleStore,
    rule_entry_to_json,
    export_definitions,
)
from surgewatch.sources.warehouse import Warehouse

NOISY_RULES_PER_MONTH = 20


def import_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the draft rule files into a copy of the rule store, and return the action taken for each rule."""
    warehouse = Warehouse(spark, data_dir)
    store = RuleStore(spark, create_temp_path(spark, "rule-import"))
    store.seed(warehouse.table("stored_rules"), *warehouse.rule_tables())
    actions = store.import_documents(warehouse.table("definition_files"))
    merged = store.definitions().join(actions, "rule_id", "left")
    return merged.selectExpr(
        "rule_id", "coalesce(action, 'kept') AS action", "mapping", "levels"
    )


def export_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid stored rules as JSON files that round-trip to the same definitions."""
    definitions = Warehouse(spark, data_dir).rules.definitions()
    return export_definitions(
        definitions, create_temp_path(spark, "rule-export")
    ).select("rule_id", rule_entry_to_json())


def rule_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every difference between the stored rules and the draft rule files."""
    warehouse = Warehouse(spark, data_dir)
    return rule_review.diff_rules(warehouse.rules, warehouse.draft_rules())


def rule_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rules that share sources, directly or transitively (connected components)."""
    return rule_review.group_overlapping_rules(
        Warehouse(spark, data_dir).table("stored_mappings")
    )


def rule_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive rules, sources with no events and long gaps in each rule's event stream."""
    warehouse = Warehouse(spark, data_dir)
    return rule_review.rule_activity(
        warehouse.table("stored_rules"), warehouse.bundled_events(), warehouse.rules
    )


def control_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending control log to copies of the control tables, and return the levels of the open controls."""
    warehouse = Warehouse(spark, data_dir)
    temp_dir = create_temp_path(spark, "control-log")
    store = ControlStore.in_folder(spark, temp_dir, skip_stored=True)
    store.seed(*warehouse.control_tables())
    apply_control_log(
        warehouse.table("control_records"),
        warehouse.table("stored_rules"),
        store,
        temp_dir,
    )
    return get_open_levels(store, *warehouse.control_tables())


def close_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the operators' closure requests into a copy of the control table."""
    warehouse = Warehouse(spark, data_dir)
    controls = apply_closure_requests(
        warehouse.table("stored_controls"),
        warehouse.table("breach_closures"),
        create_temp_path(spark, "closing"),
    )
    return controls.select(
        "control_id", "rule_id", "control_status", "closure_id", "open_ms"
    )


def control_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data integrity issues in the control tables caused by replays, partial writes and manual edits."""
    warehouse = Warehouse(spark, data_dir)
    return control_reports.audit_controls(
        *warehouse.control_tables(), warehouse.table("stored_levels")
    )


def escalation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of breaches that reached, skipped to or stopped at each level, with escalation times."""
    return control_reports.escalation_funnel(
        *Warehouse(spark, data_dir).control_tables()
    )


def noisy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top twenty rules by breach count in each month."""
    warehouse = Warehouse(spark, data_dir)
    return control_reports.top_rules_by_breaches(
        *warehouse.control_tables(),
        warehouse.table("stored_rules"),
        NOISY_RULES_PER_MONTH
    )
