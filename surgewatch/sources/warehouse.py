"""Read the event archives, rule store and control store from a folder of Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from surgewatch.operators.bundles import bundle_events
from surgewatch.operators.controls import active_controls
from surgewatch.operators.enrichment import filter_usable_events, with_rule
from surgewatch.operators.rules import RuleBook
from surgewatch.operators.timeline import Timeline
from surgewatch.schemas import TABLE_SCHEMAS
from surgewatch.sources.documents import parse_rules


class Warehouse:
    """Provides the tables in `schemas.TABLE_SCHEMAS`, stored at `<folder>/<name>.parquet`, and common views."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table's current contents using its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def rule_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the stored mappings and levels."""
        return self.table("stored_mappings"), self.table("stored_levels")

    def control_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the stored controls and the levels they reached."""
        return self.table("stored_controls"), self.table("stored_control_levels")

    @cached_property
    def rules(self) -> RuleBook:
        """The stored rules, cached on first access."""
        return RuleBook.from_tables(*self.rule_tables())

    def draft_rules(self) -> RuleBook:
        """Parse the rules in the archived definition files."""
        return RuleBook.from_definitions(
            parse_rules(self.table("definition_files")).rows
        )

    def events(self) -> DataFrame:
        """Return the usable archived events."""
        return filter_usable_events(self.table("in_events"))

    def mapped_events(self) -> DataFrame:
        """Return the usable archived events that map to a rule, enriched with `rule_id`."""
        return with_rule(self.events(), self.rules)

    def bundled_events(self) -> DataFrame:
        """Return the mapped events as materialized bundles, for operators that scan them more than once."""
        return bundle_events(self.events(), self.rules.owners)

    def timeline(self) -> Timeline:
        """Build a timeline of each rule's archived events, ordered by event time."""
        return Timeline.build(self.bundled_events(), self.rules.levels)

    def active_controls(self) -> DataFrame:
        """Return each rule's open breach."""
        return active_controls(*self.control_tables())
