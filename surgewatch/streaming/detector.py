"""Streaming breach detection: each micro-batch updates the rule state and writes its alerts to any number of sinks.

Lateness is determined per event in arrival order, so results do not depend on micro-batch boundaries.
"""

import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgewatch.functions.times import HOUR_MS, epoch_micros, epoch_millis, next_reload
from surgewatch.operators.enrichment import IS_USABLE, filter_usable_events
from surgewatch.operators.lateness import SlowestShardClosings, WindowClosings
from surgewatch.operators.rules import RuleBook
from surgewatch.plans.workspace import checkpoint
from surgewatch.schemas import EVENTS_SCHEMA
from surgewatch.settings import Settings
from surgewatch.sinks.alerts import AlertSink
from surgewatch.sinks.folders import BatchFolder, format_batch_name
from surgewatch.streaming.ingest import REJECTED_RECORDS_SCHEMA, as_events
from surgewatch.streaming.replay import Feed, process_all_input, started
from surgewatch.streaming.rule_state import Progress, RuleStateStore

BACKFILL = "backfill"
_END_OF_INPUT = "end of input"


@dataclass(frozen=True)
class LoadedRules:
    """A snapshot of the rule and control stores, as used by the detector.

    Attributes:
        route: Adds `rule_id` to events and drops those that match no rule in `context`.
        context: Each valid rule's config (`terms`), control open time (`open_since_us`) and `closures`.
        has_controls: Whether an expired breach suppresses its rule's alerts until a reload shows it as closed.
        has_closures: Whether alerts stay suppressed until a closure, regardless of the loaded controls.
        valid_until_ms: The arrival time at which the rules must be reloaded, if known.
    """

    route: Callable[[DataFrame], DataFrame]
    context: DataFrame
    has_controls: bool = False
    has_closures: bool = False
    valid_until_ms: int | None = None

    @classmethod
    def of(
        cls,
        rule_book: RuleBook,
        controls: DataFrame | None = None,
        closures: DataFrame | None = None,
        *,
        refresh_ms: int = HOUR_MS,
        name: str | None = None,
        valid_until_ms: int | None = None,
    ) -> "LoadedRules":
        """Build a snapshot from a rule book and, optionally, per-rule controls and operator closures.

        Controls have `rule_id`, `breached` and optionally `created_at`. A closure (rule_id, closed_at) takes effect
        at the next multiple of `refresh_ms`. Only the latest per interval is kept, which bounds a hot rule's array.
        """
        context = rule_book.levels.rows.select(
            "rule_id",
            F.struct("levels", F.lit(name).cast("string").alias("rule_set")).alias(
                "terms"
            ),
            F.expr("bigint(NULL) AS open_since_us"),
            F.expr(
                "CAST(NULL AS array<struct<closed_us: bigint, reload_ms: bigint>>) AS closures"
            ),
        )
        if controls is not None:
            created_us = (
                epoch_micros("created_at")
                if "created_at" in controls.columns
                else F.lit(None)
            )
            open_controls = controls.filter("breached").select(
                "rule_id", F.coalesce(created_us, F.lit(0)).alias("open_since_us")
            )
            context = context.drop("open_since_us").join(
                open_controls, "rule_id", "left"
            )
        if closures is not None:
            closures_by_rule = (
                closures.dropna(subset=["rule_id", "closed_at"])
                .groupBy(
                    "rule_id", next_reload("closed_at", refresh_ms).alias("reload_ms")
                )
                .agg(F.max(epoch_micros("closed_at")).alias("closed_us"))
                .groupBy("rule_id")
                .agg(
                    F.expr(
                        "sort_array(collect_list(struct(closed_us, reload_ms))) AS closures"
                    )
                )
            )
            context = context.drop("closures").join(closures_by_rule, "rule_id", "left")
        provided = controls is not None, closures is not None
        final_context = checkpoint(context) if any(provided) else context
        # Detecting skewed sources in each step is cheaper than replicating every source in each step's shuffle.
        return cls(rule_book.owners.join_to, final_context, *provided, valid_until_ms)


# Loads the rules in effect at a given arrival time.
RuleLoader = Callable[[int], LoadedRules]


def make_static_rule_loader(
    rule_book: RuleBook, controls: DataFrame | None = None
) -> RuleLoader:
    """Return a loader for a fixed set of rules and controls."""
    return lambda arrived_ms: LoadedRules.of(rule_book, controls)


class _Summary(NamedTuple):
    first_arrival_ms: int
    last_arrival_ms: int
    clocks_ms: dict[str, int]


class BreachStream:
    """Detects breaches in a stream, storing its checkpoints, state and side outputs under `folder`.

    `source` is an arrival-ordered stream of either events (`schemas.EVENTS_SCHEMA`) or raw bus records
    (`schemas.BUS_RECORDS_SCHEMA`). Rejected records go to `quarantine`, and events for closed windows to `late_events`.
    Events without `arrived_at` and `seq_no` are treated as arriving together with the rest of their micro-batch.
    """

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        load_rules: RuleLoader,
        sinks: Sequence[AlertSink],
        settings: Settings = Settings(),
    ) -> None:
        if settings.ttl_clock == "arrival" and "arrived_at" not in source.columns:
            raise ValueError("the arrival clock needs a source with arrived_at")
        self.spark = source.sparkSession
        self.source = source
        self.folder = folder
        self.load_rules = load_rules
        self.sinks = sinks
        self.settings = settings
        self.states = RuleStateStore(self.spark, f"{folder}/state", settings)
        self.quarantine = BatchFolder(
            self.spark, f"{folder}/quarantine", REJECTED_RECORDS_SCHEMA
        )
        self.late_events = BatchFolder(
            self.spark, f"{folder}/late_events", f"{EVENTS_SCHEMA}, shard_id string"
        )
        self._rules: LoadedRules | None = None
        self._loaded_ms = self._loaded_after_window_ms = 0

    def backfill(self, archive: DataFrame) -> None:
        """Process an archive as one batch, including late events, so that the stream can start where it ends.

        The archive's last windows stay open. This is a no-op once the stream has started.
        """
        if self.states.progress.batch in (None, BACKFILL):
            self._take_in(archive.drop("seq_no"), BACKFILL)

    def run(self, feed: Feed = (), end_of_input: bool = True) -> None:
        """Process all available input, including any that `feed` adds, then stop. A later call resumes.

        If `end_of_input` is true, all windows are closed. Otherwise open windows remain in the state store.
        """
        with self._started() as query:
            process_all_input(query, feed)
        if end_of_input and self.states.progress.batch not in (None, _END_OF_INPUT):
            self._close_all_windows()

    def serve(self) -> None:
        """Run until the query fails or is stopped."""
        with self._started() as query:
            query.awaitTermination()

    def _started(self) -> AbstractContextManager[StreamingQuery]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with as_events(
                batch_df, self.quarantine, format_batch_name(batch_id)
            ) as events:
                self._take_in(events, format_batch_name(batch_id))

        # Redeliver in case the previous run failed after committing its state but before writing to every sink.
        self._deliver()
        writer = self.source.writeStream.trigger(
            processingTime=f"{self.settings.trigger_ms} milliseconds"
        )
        return started(writer.foreachBatch(process_batch), f"{self.folder}/offsets")

    def _take_in(self, batch_df: DataFrame, batch_name: str) -> None:
        """Process the uncommitted part of a batch, in one step per rule set in effect during it."""
        while (
            progress := self.states.progress
        ).batch != batch_name or progress.paused_ms is not None:
            pending_df = (
                batch_df
                if progress.batch != batch_name
                else batch_df.filter(epoch_millis("arrived_at") >= progress.paused_ms)
            )
            summary = self._summary(pending_df)
            rules = self._rules_at(summary.first_arrival_ms)
            paused_ms = None
            if (
                rules.valid_until_ms is not None
                and rules.valid_until_ms <= summary.last_arrival_ms
            ):
                paused_ms = rules.valid_until_ms
                pending_df = pending_df.filter(epoch_millis("arrived_at") < paused_ms)
                summary = self._summary(pending_df)
            closed_until_ms = max(
                progress.closed_until_ms,
                self.settings.open_from(min(summary.clocks_ms.values())),
            )
            arrived_ms = max(progress.arrived_ms, summary.last_arrival_ms)
            self._step(
                filter_usable_events(pending_df),
                rules,
                Progress(
                    batch_name,
                    paused_ms,
                    closed_until_ms,
                    summary.clocks_ms,
                    arrived_ms,
                ),
            )

    def _step(self, events: DataFrame, rules: LoadedRules, progress: Progress) -> None:
        previous = self.states.progress
        window_ms = self.settings.window_ms
        is_late = F.col("time_ms") < previous.closed_until_ms
        on_time_df = events.filter(~is_late)
        late_df = events.filter(is_late)
        close_triggers = None
        if "seq_no" in events.columns:
            open_windows = self.states.waiting_windows()
            if self.settings.shards:
                clocks_ms = {
                    shard: previous.clocks_ms.get(shard, 0)
                    for shard in self.settings.shards
                }
                closings = SlowestShardClosings(
                    on_time_df,
                    window_ms,
                    open_windows,
                    clocks_ms,
                    progress.closed_until_ms,
                )
            else:
                closings = WindowClosings(on_time_df, window_ms, open_windows)
            late_df = late_df.unionByName(closings.late().drop("window_end_ms"))
            on_time_df = closings.on_time()
            close_triggers = closings.releases
        self.late_events.append(late_df, format_batch_name(self.states.version + 1))

        unreported_after_ms = (
            0
            if rules.has_closures
            else self._loaded_after_window_ms if rules.has_controls else None
        )
        self.states.advance(
            rules.route(on_time_df),
            rules.context,
            progress,
            close_triggers,
            unreported_after_ms,
        )
        self._deliver()

    def _close_all_windows(self) -> None:
        previous = self.states.progress
        last_end_ms = (
            self.states.waiting_windows().agg(F.max("window_end_ms")).first()[0] or 0
        )
        progress = Progress(
            _END_OF_INPUT,
            None,
            max(previous.closed_until_ms, last_end_ms),
            previous.clocks_ms,
            previous.arrived_ms,
        )
        empty_df = self.spark.read.schema(EVENTS_SCHEMA).parquet().drop("seq_no")
        self._step(empty_df, self._rules_at(previous.arrived_ms), progress)

    def _summary(self, df: DataFrame) -> _Summary:
        """Return the arrival time range and the updated event-time clocks. Collects one row per tracked shard."""
        previous = self.states.progress
        shards = list(self.settings.shards)
        shard_key = (
            F.when(F.col("shard_id").isin(shards), F.col("shard_id"))
            if shards
            else F.lit("")
        )
        arrival_time = (
            epoch_millis("arrived_at")
            if "arrived_at" in df.columns
            else F.lit(previous.arrived_ms)
        )
        event_time = F.expr(f"if({IS_USABLE}, time_ms, 0)")
        shard_stats = (
            df.groupBy(shard_key)
            .agg(F.max(event_time), F.min(arrival_time), F.max(arrival_time))
            .collect()
        )
        max_event_ms = {shard: clock_ms for shard, clock_ms, _, _ in shard_stats}
        arrivals = [arrival for row in shard_stats for arrival in row[2:]] or [
            previous.arrived_ms
        ]
        clocks_ms = {
            shard: max(previous.clocks_ms.get(shard, 0), max_event_ms.get(shard, 0))
            for shard in shards or [""]
        }
        return _Summary(min(arrivals), max(arrivals), clocks_ms)

    def _rules_at(self, arrived_ms: int) -> LoadedRules:
        """Return the cached rules, reloading them if they have expired or a new refresh interval has started."""
        rules = self._rules
        refresh_ms = self.settings.refresh_ms
        now_ms = (
            arrived_ms
            if self.settings.ttl_clock == "arrival"
            else int(time.time() * 1000)
        )
        refresh_due = refresh_ms == 0 or (
            refresh_ms is not None
            and now_ms // refresh_ms > self._loaded_ms // refresh_ms
        )
        if (
            rules is None
            or refresh_due
            or (rules.valid_until_ms is not None and rules.valid_until_ms <= arrived_ms)
        ):
            self._loaded_ms, self._loaded_after_window_ms = (
                now_ms,
                self.states.progress.closed_until_ms,
            )
            self._rules = self.load_rules(arrived_ms)
        return self._rules

    def _deliver(self) -> None:
        alerts = self.states.alerts()
        if self.states.version and not alerts.isEmpty():
            for sink in self.sinks:
                sink(alerts, format_batch_name(self.states.version))
