"""Import and export rule definitions between JSON files and the rule store."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.times import utc_now
from surgewatch.operators.rules import nest_levels, nest_sources
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint
from surgewatch.sinks.folders import SnapshotTable, have_same_rows, write_once
from surgewatch.sinks.reports import write_report
from surgewatch.sources.documents import parse_rules, read_documents

# Limits of the store's column types: varchar(8) IDs and smallint counts.
MAX_ID_LENGTH = 8
MAX_EVENT_COUNT = 32_767

RULES_PER_FILE = 500


class RuleStore:
    """Snapshot tables for rules, mappings and levels."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.rules = SnapshotTable(spark, f"{folder}/rules")
        self.mappings = SnapshotTable(spark, f"{folder}/mappings")
        self.levels = SnapshotTable(spark, f"{folder}/levels")

    def seed(self, rules: DataFrame, mappings: DataFrame, levels: DataFrame) -> None:
        """Initialize any tables that do not exist yet from the given DataFrames."""
        self.rules.seed(rules)
        self.mappings.seed(mappings)
        self.levels.seed(levels)

    def definitions(self) -> DataFrame:
        """Return (rule_id, mapping, levels) for every rule in the rules table, including invalid ones."""
        return (
            self.rules.read()
            .join(nest_sources(self.mappings.read()), "rule_id", "left")
            .join(nest_levels(self.levels.read()), "rule_id", "left")
            .selectExpr(
                "rule_id",
                "coalesce(mapping, array()) AS mapping",
                "coalesce(levels, array()) AS levels",
            )
        )

    def import_documents(self, documents: DataFrame) -> DataFrame:
        """Upsert the rule definitions in `documents` into the store.

        Rejected files, and rules that are invalid or exceed the store's column limits, are reported and skipped.
        The import is idempotent: rerunning it completes an interrupted import and otherwise changes nothing.

        Returns:
            One row (rule_id, action) per imported rule, where action is inserted, updated or unchanged.
        """
        parsed = parse_rules(documents)
        candidates = checkpoint(
            parsed.rows.withColumn("reason", _rejection_reason()).drop("valid")
        )
        write_report(parsed.rejected_files, self.folder, "rejected_rule_files")
        write_report(
            candidates.filter("reason IS NOT NULL"), self.folder, "refused_rules"
        )

        valid_df = candidates.filter("reason IS NULL")
        existing_df = self.definitions().selectExpr(
            "rule_id", "struct(mapping, levels) AS stored"
        )
        action_sql = """CASE WHEN stored IS NULL THEN 'inserted'
            WHEN stored = struct(mapping, levels) THEN 'unchanged' ELSE 'updated' END AS action"""
        actions = Lookup(
            valid_df.join(existing_df, "rule_id", "left").selectExpr(
                "rule_id", action_sql
            ),
            ["rule_id"],
        )

        levels = valid_df.selectExpr("rule_id", "inline(levels)")
        _replace_rows(
            self.levels,
            actions,
            levels.withColumn("event_count", F.expr("smallint(event_count)")),
        )
        _replace_rows(
            self.mappings,
            actions,
            valid_df.selectExpr("rule_id", "explode(mapping) AS eoi_id"),
        )
        new_rules = actions.rows.filter("action = 'inserted'").select(
            "rule_id", utc_now().alias("created_at")
        )
        self.rules.publish(
            self.rules.read().unionByName(new_rules, allowMissingColumns=True)
        )
        return actions.rows


def rule_entry_to_json() -> Column:
    """Serialize a definition (rule_id, mapping, levels) as a JSON entry for a rule file."""
    levels_sql = (
        "transform(levels, "
        "l -> named_struct('level', l.level_no, 'count', l.event_count, 'duration', l.duration_ms))"
    )
    rule_sql = (
        f"named_struct('id', rule_id, 'mapping', mapping, 'levels', {levels_sql})"
    )
    return F.expr(f"to_json(named_struct('rule', {rule_sql})) AS entry_json")


def export_definitions(
    definitions: DataFrame, folder: str, rules_per_file: int = RULES_PER_FILE
) -> DataFrame:
    """Write definitions as rule files to a new folder, then read them back and return them.

    Raises:
        ValueError: The definitions read back do not match, e.g. because the folder contains an older export.
    """
    definitions = checkpoint(definitions)
    n_files = max(1, math.ceil(definitions.count() / rules_per_file))
    documents = (
        definitions.select(
            F.expr(f"pmod(xxhash64(rule_id), {n_files}) AS file_no"),
            rule_entry_to_json(),
        )
        .groupBy("file_no")
        .agg(F.expr("array_join(sort_array(collect_list(entry_json)), ',') AS entries"))
        .selectExpr("file_no", """concat('{"rules":[', entries, ']}') AS document""")
    )
    write_once(documents, folder, "text", ["file_no"])
    reloaded_df = parse_rules(
        read_documents(definitions.sparkSession, folder)
    ).rows.drop("valid")
    if not have_same_rows(reloaded_df, definitions):
        raise ValueError(
            f"the files in {folder} do not load to the exported definitions"
        )
    return reloaded_df


def _rejection_reason() -> Column:
    return F.expr(
        f"""CASE WHEN NOT valid THEN 'invalid'
        WHEN exists(array_append(mapping, rule_id), id -> length(id) > {MAX_ID_LENGTH}) THEN 'id_too_long'
        WHEN array_max(levels.event_count) > {MAX_EVENT_COUNT} THEN 'count_too_large' END"""
    )


def _replace_rows(
    table: SnapshotTable, replaced_rules: Lookup, updates_df: DataFrame
) -> None:
    """Replace the rows for `replaced_rules` with `updates_df`, preserving `created_at` on unchanged rows."""
    existing_df = table.read()
    timestamped_df = updates_df.join(
        existing_df, updates_df.columns, "left"
    ).withColumn("created_at", F.coalesce("created_at", utc_now()))
    table.publish(
        replaced_rules.join_to(existing_df, "left_anti").unionByName(timestamped_df)
    )
