"""Incremental daily batch detection that persists each rule's state between runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.times import DAY_MS, midnight_ms
from surgewatch.operators.detection import as_alerts
from surgewatch.operators.enrichment import filter_usable_events
from surgewatch.operators.rules import RuleBook
from surgewatch.operators.timeline import ALL_TIME_MS
from surgewatch.schemas import ALERTS_SCHEMA
from surgewatch.settings import DEFAULT_WINDOW_MS, Settings
from surgewatch.sinks.folders import BatchFolder
from surgewatch.streaming.detector import LoadedRules
from surgewatch.streaming.rule_state import Progress, RuleStateStore


def filter_events_by_day(
    events: DataFrame,
    day: date,
    include_earlier: bool = False,
    include_later: bool = False,
) -> DataFrame:
    """Filter events to one UTC day, optionally including all earlier or later events for a first or last run."""
    if not include_earlier:
        events = events.filter(F.col("time_ms") >= midnight_ms(day))
    return (
        events
        if include_later
        else events.filter(F.col("time_ms") < midnight_ms(day) + DAY_MS)
    )


class DailyDetection:
    """Daily detection job whose runs together produce the same alerts as a single run over the full history.

    Each run saves a new version of `<folder>/state` and appends a batch, named by date, to `<folder>/alerts`. Rules
    may change between runs: a breach retains all its events, so new and modified levels are evaluated correctly.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleBook,
        window_ms: int = DEFAULT_WINDOW_MS,
    ) -> None:
        if DAY_MS % window_ms:
            raise ValueError(f"windows of {window_ms} ms would straddle midnight")
        self.rules = LoadedRules.of(rules)
        self.states = RuleStateStore(spark, f"{folder}/state", Settings(window_ms))
        self.alerts = BatchFolder(
            spark, f"{folder}/alerts", f"{ALERTS_SCHEMA}, run_day date"
        )

    def run(self, day: date, events: DataFrame) -> None:
        """Process one day of events (eoi_id, time_ms). Days must run in order; rerunning a day is a no-op."""
        batch = day.isoformat()
        last_batch = self.states.progress.batch
        # The previous run may have failed after saving its state but before writing its alerts.
        if last_batch and not self.alerts.has(last_batch):
            self._store_alerts()
        if self.alerts.has(batch):
            return
        if last_batch and batch < last_batch:
            raise ValueError(f"cannot run {batch} after {last_batch}")
        progress = Progress(batch, closed_until_ms=ALL_TIME_MS)
        self.states.advance(
            self.rules.route(filter_usable_events(events)), self.rules.context, progress
        )
        self._store_alerts()

    def _store_alerts(self) -> None:
        day = self.states.progress.batch
        alerts = as_alerts(self.states.alerts(), ["rule_id"])
        self.alerts.append(
            alerts.withColumn("run_day", F.lit(date.fromisoformat(day))), day
        )
