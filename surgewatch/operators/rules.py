"""Rule definitions, validation and source ownership."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint
from surgewatch.schemas import LEVELS_TYPE, UNDEFINED_RULE_ID

# SQL predicates on `rule_id` and sorted `levels` that flag an invalid rule. Null numeric fields also fail validation.
VALIDATION_CHECKS = {
    "reserved_id": f"rule_id = '{UNDEFINED_RULE_ID}'",
    "no_levels": "size(levels) = 0",
    "level_numbers": "array_contains(transform(levels, (level, index) -> level.level_no <=> index), false)",
    "bad_count": "exists(levels, level -> coalesce(level.event_count < 1, true))",
    "bad_duration": "exists(levels, level -> coalesce(level.duration_ms < 0, true))",
}


@dataclass(frozen=True)
class Rule:
    """A rule defined in code or in a profile. `levels` are (event_count, duration_ms) pairs, starting at level 0."""

    rule_id: str
    sources: Iterable[str]
    levels: Iterable[tuple[int, int]]


def validation_errors() -> Column:
    """Return an array of failed check names for a row with `rule_id` and `levels`."""
    error_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in VALIDATION_CHECKS.items()
    )
    return F.expr(f"array_compact(array({error_exprs}))")


def is_valid() -> Column:
    """Return whether a row with `rule_id` and `levels` passes all validation checks."""
    return F.expr(f"NOT ({' OR '.join(VALIDATION_CHECKS.values())})")


def nest_levels(level_rows: DataFrame) -> DataFrame:
    """Collect each rule's levels into the array `levels`, in ascending order."""
    level_struct = (
        "struct(level_no, CAST(event_count AS int) AS event_count, duration_ms)"
    )
    return level_rows.groupBy("rule_id").agg(
        F.expr(f"sort_array(collect_list({level_struct})) AS levels")
    )


def nest_sources(mappings: DataFrame) -> DataFrame:
    """Collect each rule's sources into the sorted array `mapping`."""
    return mappings.groupBy("rule_id").agg(
        F.expr("sort_array(collect_list(eoi_id)) AS mapping")
    )


class RuleBook:
    """A rule set from any origin. It may contain invalid rules, which are excluded from detection.

    Args:
        mappings: Distinct rows (rule_id, eoi_id).
        rule_levels: One row (rule_id, levels) per rule, with the levels sorted.
    """

    def __init__(self, mappings: DataFrame, rule_levels: DataFrame) -> None:
        self.mappings = mappings.select("rule_id", "eoi_id")
        self.rule_levels = rule_levels.select("rule_id", "levels")

    @classmethod
    def from_tables(cls, mappings: DataFrame, level_rows: DataFrame) -> "RuleBook":
        """Build a rule set from the store's tables, which have one row per source and one per level."""
        return cls(mappings, nest_levels(level_rows))

    @classmethod
    def from_definitions(cls, definitions: DataFrame) -> "RuleBook":
        """Build a rule set from (rule_id, mapping, levels) rows."""
        definitions = checkpoint(definitions)
        return cls(definitions.withColumn("eoi_id", F.explode("mapping")), definitions)

    @classmethod
    def from_rules(cls, spark: SparkSession, rules: Iterable[Rule]) -> "RuleBook":
        """Build a rule set from `Rule` objects, deduplicating by id and keeping the last occurrence."""
        rows_by_id = {
            rule.rule_id: (
                rule.rule_id,
                sorted(set(rule.sources)),
                [(level_no, *level) for level_no, level in enumerate(rule.levels)],
            )
            for rule in rules
        }
        schema = f"rule_id string, mapping array<string>, levels {LEVELS_TYPE}"
        return cls.from_definitions(
            spark.createDataFrame(list(rows_by_id.values()), schema)
        )

    @cached_property
    def levels(self) -> Lookup:
        """Lookup of `levels` by `rule_id`, for valid rules only."""
        return Lookup(self.rule_levels.filter(is_valid()), ["rule_id"])

    @cached_property
    def owners(self) -> Lookup:
        """Lookup of the `rule_id` that owns each source."""
        return Lookup(self.ownership().drop("claimants"), ["eoi_id"])

    def claims(self) -> DataFrame:
        """Return the mappings of valid rules."""
        return self.levels.for_filtering.join_to(self.mappings, "left_semi")

    def ownership(self) -> DataFrame:
        """Return (eoi_id, rule_id, claimants) rows. Of the valid rules mapping a source, the highest id owns it."""
        return (
            self.claims()
            .groupBy("eoi_id")
            .agg(F.max("rule_id").alias("rule_id"), F.count("*").alias("claimants"))
        )

    def definitions(self) -> DataFrame:
        """Return (rule_id, mapping, levels) rows for valid rules that map at least one source."""
        return nest_sources(self.mappings).join(self.levels.rows, "rule_id")

    def mapped_levels(self) -> DataFrame:
        """Return (rule_id, levels) rows for valid rules that map at least one source."""
        return self.levels.rows.join(
            self.mappings.select("rule_id").distinct(), "rule_id"
        )

    def level_rows(self) -> DataFrame:
        """Explode `mapped_levels` into (rule_id, level_no, event_count, duration_ms) rows."""
        return self.mapped_levels().selectExpr("rule_id", "inline(levels)")

    def faults(self, listed_rules: DataFrame | None = None) -> DataFrame:
        """Return validation issues as (rule_id, fault, invalid) rows. Having no sources is reported but not invalid.

        `listed_rules` adds rules that may have neither levels nor sources.
        """
        mapped_rules = (
            self.mappings.select("rule_id").distinct().withColumn("mapped", F.lit(True))
        )
        rules = self.rule_levels.join(mapped_rules, "rule_id", "full")
        if listed_rules is not None:
            rules = rules.join(listed_rules.select("rule_id"), "rule_id", "full")
        mapping_warnings = F.expr("if(mapped, array(), array('no_mapping'))")
        return (
            rules.withColumn("levels", F.expr("coalesce(levels, array())"))
            .select(
                "rule_id",
                F.explode(F.concat(validation_errors(), mapping_warnings)).alias(
                    "fault"
                ),
            )
            .withColumn("invalid", F.expr("fault <> 'no_mapping'"))
        )
