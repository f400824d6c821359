"""Reports for rule maintainers: pending changes, overlapping rules and inactive feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.bundles import as_bundles
from surgewatch.operators.rules import RuleBook
from surgewatch.operators.timeline import Timeline
from surgewatch.plans.components import connected_components
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint


def diff_rules(old: RuleBook, new: RuleBook) -> DataFrame:
    """Return one row per difference between the `old` rules in effect and the valid `new` rules.

    An old rule is in effect if it is valid and maps at least one source.
    """
    joined_levels = checkpoint(
        old.mapped_levels()
        .withColumnRenamed("levels", "old")
        .join(new.levels.rows.withColumnRenamed("levels", "new"), "rule_id", "full")
    )
    rule_diff = joined_levels.filter("old IS NULL OR new IS NULL").selectExpr(
        "rule_id",
        "if(old IS NULL, 'rule_added', 'rule_removed') AS change_kind",
        "'' AS item",
    )
    matched_rules = joined_levels.dropna(subset=["old", "new"])
    changed_mappings = (
        old.mappings.withColumn("change_kind", F.lit("source_removed"))
        .unionByName(new.mappings.withColumn("change_kind", F.lit("source_added")))
        .groupBy("rule_id", F.col("eoi_id").alias("item"))
        .agg(F.expr("if(count(*) = 1, max(change_kind), NULL) AS change_kind"))
        .filter("change_kind IS NOT NULL")
    )
    source_diff = Lookup(matched_rules.select("rule_id"), ["rule_id"]).join_to(
        changed_mappings, costly=True
    )
    level_diff = (
        matched_rules.selectExpr(
            "rule_id", "posexplode(arrays_zip(old, new)) AS (level_no, level)"
        )
        .filter("NOT level.old <=> level.new")
        .selectExpr(
            "rule_id",
            """CASE WHEN level.old IS NULL THEN 'level_added' WHEN level.new IS NULL THEN 'level_removed'
                ELSE 'level_changed' END AS change_kind""",
            "string(level_no) AS item",
            "level.old.event_count AS old_count",
            "level.new.event_count AS new_count",
            "level.old.duration_ms AS old_duration_ms",
            "level.new.duration_ms AS new_duration_ms",
        )
    )
    return rule_diff.unionByName(source_diff).unionByName(
        level_diff, allowMissingColumns=True
    )


def group_overlapping_rules(mappings: DataFrame) -> DataFrame:
    """Group rules connected through shared sources, and count each group's rules and shared sources."""
    shared_sources = Lookup(
        mappings.groupBy("eoi_id")
        .agg(F.min("rule_id").alias("other"), F.count("*").alias("rules"))
        .filter("rules > 1"),
        ["eoi_id"],
    )
    # Linking each rule to the source's minimum rule id gives the same components as linking all pairs.
    roots = connected_components(
        shared_sources.join_to(mappings).selectExpr("rule_id AS node", "other")
    )
    shared_source_counts = shared_sources.rows.groupBy(
        F.col("other").alias("node")
    ).count()
    members = checkpoint(
        mappings.selectExpr("rule_id AS node")
        .distinct()
        .join(roots, "node", "left")
        .join(shared_source_counts, "node", "left")
        .selectExpr(
            "node AS rule_id",
            "coalesce(root, node) AS group_id",
            "coalesce(count, 0) AS sources",
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_rules"), F.sum("sources").alias("shared_sources")
    )
    joined = Lookup(group_sizes, ["group_id"]).join_to(members)
    return joined.select("rule_id", "group_id", "group_rules", "shared_sources")


def rule_activity(
    listed_rules: DataFrame, events: DataFrame, rules: RuleBook
) -> DataFrame:
    """Report each listed rule's source counts, traffic and longest event gap. `events` must have `rule_id`."""
    mapped_counts = rules.mappings.groupBy("rule_id").agg(
        F.count("*").alias("mapped_sources")
    )
    owned_counts = rules.owners.rows.groupBy("rule_id").agg(
        F.count("*").alias("owned_sources")
    )
    traffic = (
        as_bundles(events)
        .groupBy("rule_id")
        .agg(
            F.count_distinct("eoi_id").alias("active_sources"),
            F.sum(F.size("times")).alias("event_total"),
            F.max(F.array_max("times")).alias("last_ms"),
        )
    )
    report = listed_rules.select("rule_id")
    for metrics in (
        mapped_counts,
        owned_counts,
        traffic,
        _longest_gaps(Timeline.build(events, rules.levels)),
    ):
        report = report.join(metrics, "rule_id", "left")
    return report.fillna(
        0, ["mapped_sources", "owned_sources", "active_sources", "event_total"]
    )


def _longest_gaps(timeline: Timeline) -> DataFrame:
    gaps_expr = "transform(times, (time_ms, index) -> coalesce(get(times, index + 1), next_ms) - time_ms)"
    return timeline.pages.groupBy("rule_id").agg(
        F.expr(f"max(array_max({gaps_expr})) AS longest_gap_ms")
    )
