"""Sink that applies control records to the control table and the control level table.

A level 0 record opens a control. Every record then adds its level to each control of its rule that is open at
that point. The two tables cannot be written in one transaction, so each batch's changes are first committed to a
write-ahead journal and then copied to the tables. A retry completes the copy instead of recomputing the changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.times import utc_now
from surgewatch.operators.closures import with_next_closure
from surgewatch.operators.controls import active_controls
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint
from surgewatch.schemas import (
    STATUS_CLOSED,
    CONTROL_LEVELS_SCHEMA,
    CONTROL_RECORDS_SCHEMA,
    CONTROLS_SCHEMA,
    STATUS_OPEN,
)
from surgewatch.sinks.database import KeyedTable
from surgewatch.sinks.folders import BatchFolder, format_batch_name
from surgewatch.sources.tables import Table

JOURNAL_SCHEMA = f"change string, {CONTROL_RECORDS_SCHEMA}, control_id bigint, created_at timestamp_ntz"
CLOSED_CONTROLS_SCHEMA = "control_id bigint, closed_at timestamp_ntz, closure_id bigint"
SEED_BATCH = "seed"

_BREACH_KEY = ["rule_id", "breach_start"]
_RECORD_KEY = [*_BREACH_KEY, "breach_level"]


class ControlStore:
    """Manages the two control tables and their write-ahead journal.

    With `skip_stored`, a level 0 record does not open a control if one with the same rule and breach start
    already exists, regardless of status. Use it for external logs, which may repeat breaches that predate the
    journal.
    """

    def __init__(
        self,
        controls: BatchFolder | KeyedTable,
        levels: BatchFolder | KeyedTable,
        folder: str,
        skip_stored: bool = False,
    ) -> None:
        self.controls = controls
        self.levels = levels
        self.journal = BatchFolder(controls.spark, f"{folder}/journal", JOURNAL_SCHEMA)
        self.closed = BatchFolder(
            controls.spark, f"{folder}/closed", CLOSED_CONTROLS_SCHEMA
        )
        self.skip_stored = skip_stored
        self._next_entry: int | None = None

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, skip_stored: bool = False
    ) -> "ControlStore":
        """Create a store backed by Parquet folders."""
        controls = BatchFolder(spark, f"{folder}/controls", CONTROLS_SCHEMA)
        return cls(
            controls,
            BatchFolder(spark, f"{folder}/levels", CONTROL_LEVELS_SCHEMA),
            folder,
            skip_stored,
        )

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        controls: Table,
        levels: Table,
        folder: str,
        skip_stored: bool = False,
        generated_ids: bool = False,
    ) -> "ControlStore":
        """Create a store backed by database tables, with the journal in `folder`.

        With `generated_ids`, controls are inserted without an id, and their levels reference the id assigned by
        the identity column. This allows other writers to share the tables.
        """
        controls_table = KeyedTable(spark, controls, CONTROLS_SCHEMA, ["control_id"])
        if generated_ids:
            controls_table = KeyedTable(
                spark,
                controls,
                CONTROLS_SCHEMA,
                [*_BREACH_KEY, "control_status"],
                generated=["control_id"],
            )
        levels_table = KeyedTable(
            spark, levels, CONTROL_LEVELS_SCHEMA, ["control_id", "breach_level"]
        )
        return cls(controls_table, levels_table, folder, skip_stored)

    def seed(self, controls: DataFrame, levels: DataFrame) -> None:
        """Seed the tables with existing controls and levels."""
        self.controls.append(controls, SEED_BATCH)
        self.levels.append(levels, SEED_BATCH)

    def read(self) -> DataFrame:
        """Return the controls with their effective status, and `closed_at` for those closed through this store."""
        controls = self.controls.read()
        closed = self.closed.read().selectExpr(
            "control_id", "closed_at", f"'{STATUS_CLOSED}' AS new_status"
        )
        return (
            controls.join(closed, "control_id", "left")
            .withColumn("control_status", F.coalesce("new_status", "control_status"))
            .select(*controls.columns, "closed_at")
        )

    def active(self) -> DataFrame:
        """Return the currently open breach for each rule."""
        return active_controls(self._open_controls(), self.levels.read())

    def close(self, closures: DataFrame) -> None:
        """Close the controls that match operators' closure requests. Safe while a job is writing to the store.

        A request (closure_id, rule_id, closed_at) matches the rule's controls created at or before `closed_at`.
        """
        matched = with_next_closure(
            self._open_controls(), closures, "control_id"
        ).filter("closure IS NOT NULL")
        self.close_by_id(matched.select("control_id", "closure.*"))

    def close_by_id(self, controls: DataFrame) -> None:
        """Close the given controls, whose rows must match `CLOSED_CONTROLS_SCHEMA`.

        Spark can only append to the tables, so these rows go to a separate table that `read` uses to override
        the stored status. In a database, updating a control's status directly has the same effect.
        """
        self.closed.append_new(controls, ["control_id"])

    def apply(self, records: DataFrame) -> None:
        """Apply records (rule_id, breach_start, breach_level, position) in `position` order.

        Records are deduplicated within and across calls. A control takes its record's `created_at` if present,
        and the current time otherwise.
        """
        entry_no = self._recover() if self._next_entry is None else self._next_entry
        self._next_entry = None
        created_at = (
            F.min("created_at")
            if "created_at" in records.columns
            else F.lit(None).cast("timestamp_ntz")
        )
        new_records = checkpoint(
            records.groupBy(*_RECORD_KEY).agg(
                F.min("position").alias("position"), created_at.alias("created_at")
            )
        )
        if entry_no:
            # The journal is appended in time order, so this lower bound prunes all but the latest row groups.
            min_start_ms = new_records.agg(F.min("breach_start")).first()[0]
            applied = self.journal.read().filter(
                (F.col("change") == "record") & (F.col("breach_start") >= min_start_ms)
            )
            new_records = checkpoint(
                new_records.join(applied, _RECORD_KEY, "left_anti")
            )
        if not new_records.isEmpty():
            self.journal.append(self._changes(new_records), format_batch_name(entry_no))
            self._copy_to_tables(format_batch_name(entry_no))
            entry_no += 1
        self._next_entry = entry_no

    def _open_controls(self) -> DataFrame:
        controls = self.controls.read().filter(F.col("control_status") == STATUS_OPEN)
        return controls.join(self.closed.read(), "control_id", "left_anti")

    def _recover(self) -> int:
        """Replay the last journal entry in case it was only partially applied, and return the next entry number."""
        next_entry_no = self.journal.next_number()
        if next_entry_no:
            self._copy_to_tables(format_batch_name(next_entry_no - 1))
        return next_entry_no

    def _changes(self, records: DataFrame) -> DataFrame:
        """Build the journal entry for new records, joining only the stored rows of the affected rules."""
        # A control gets a level if it is open as of the rule's latest record for that level, so controls are
        # joined to one row per level instead of to every record.
        last_positions = records.groupBy("rule_id", "breach_level").agg(
            F.max("position").alias("position")
        )
        position_lookup = Lookup(last_positions, ["rule_id"])
        stored_controls = self.controls.read()
        affected = position_lookup.join_to(
            stored_controls, "left_semi", spread_by="control_id"
        )
        opening_records = records.filter("breach_level = 0")
        if self.skip_stored:
            opening_records = opening_records.join(
                affected.select(*_BREACH_KEY).distinct(), _BREACH_KEY, "left_anti"
            )
        new_controls = _assign_control_ids(opening_records, stored_controls).selectExpr(
            "control_id", "rule_id", "breach_start", "created_at", "position AS opened"
        )
        stored_open = affected.filter(F.col("control_status") == STATUS_OPEN).select(
            "control_id", "rule_id"
        )
        candidates = Lookup(stored_open, ["control_id"])
        closed, stored_levels = (
            candidates.join_evenly(table.read(), "left_semi")
            for table in (self.closed, self.levels)
        )
        existing_controls = candidates.rows.join(closed, "control_id", "left_anti")
        open_controls = existing_controls.unionByName(
            new_controls, allowMissingColumns=True
        )
        new_levels = (
            position_lookup.join_to(open_controls, spread_by="control_id")
            .filter("opened IS NULL OR opened <= position")
            .select("control_id", "breach_level")
            .join(stored_levels, ["control_id", "breach_level"], "left_anti")
        )
        changes = records.selectExpr("'record' AS change", *_RECORD_KEY)
        for change_type, df in (
            ("control", new_controls.drop("opened")),
            ("level", new_levels),
        ):
            changes = changes.unionByName(
                df.withColumn("change", F.lit(change_type)), allowMissingColumns=True
            )
        return changes

    def _copy_to_tables(self, batch_name: str) -> None:
        changes = self.journal.read(batch_name).withColumn(
            "created_at", F.coalesce("created_at", utc_now())
        )
        controls = changes.filter("change = 'control'").selectExpr(
            "control_id",
            "rule_id",
            "breach_start",
            f"'{STATUS_OPEN}' AS control_status",
            "created_at",
        )
        levels = changes.filter("change = 'level'").select(
            "control_id", "breach_level", "created_at"
        )
        self.controls.append(controls, batch_name)
        if isinstance(self.controls, KeyedTable) and self.controls.generated:
            levels = self._with_generated_ids(levels, controls)
        self.levels.append(levels, batch_name)

    def _with_generated_ids(self, levels: DataFrame, controls: DataFrame) -> DataFrame:
        """In `levels`, replace the journal ids of the new `controls` with their database-generated ids."""
        generated_ids = (
            self.controls.read()
            .groupBy(*_BREACH_KEY)
            .agg(F.max("control_id").alias("generated_id"))
        )
        id_mapping = controls.join(generated_ids, _BREACH_KEY).select(
            "control_id", "generated_id"
        )
        return levels.join(id_mapping, "control_id", "left").selectExpr(
            "coalesce(generated_id, control_id) AS control_id",
            "breach_level",
            "created_at",
        )


def _assign_control_ids(
    opening_records: DataFrame, stored_controls: DataFrame
) -> DataFrame:
    """Assign ids in record order, ascending from the maximum stored id, or descending if that could overflow."""
    min_id, max_id = (
        stored_controls.agg(F.min("control_id"), F.max("control_id"))
        .fillna(0)
        .collect()[0]
    )
    base_id, step = (
        (max(max_id, 0), 1) if max_id < 2**63 - 2**53 else (min(min_id, -1), -1)
    )
    control_id = F.expr(f"{base_id}L + {step} * (monotonically_increasing_id() + 1)")
    # The ids depend on the partitioning, so materialize them with a checkpoint before both tables use them.
    return checkpoint(
        opening_records.orderBy("position", "rule_id").withColumn(
            "control_id", control_id
        )
    )
