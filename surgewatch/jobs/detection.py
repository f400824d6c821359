"""Single entry point for detection jobs, supporting any configured source, rule loader and sinks."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from surgewatch.functions.times import epoch_millis
from surgewatch.jobs.profiles import load_profile
from surgewatch.operators.bundles import bundle_events
from surgewatch.operators.controls import active_controls
from surgewatch.operators.detection import detect_breaches
from surgewatch.operators.enrichment import filter_usable_events
from surgewatch.operators.episodes import detect_episodes
from surgewatch.operators.rules import Rule, RuleBook
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint
from surgewatch.schemas import (
    ALERTS_SCHEMA,
    BUS_RECORDS_SCHEMA,
    CONTROL_LEVELS_SCHEMA,
    CONTROLS_SCHEMA,
    EVENTS_SCHEMA,
    MAX_TIME_MS,
    TABLE_SCHEMAS,
)
from surgewatch.settings import Settings
from surgewatch.sinks import alerts as sinks
from surgewatch.sinks.control_store import ControlStore
from surgewatch.sinks.folders import BatchFolder, format_batch_name
from surgewatch.sinks.reports import write_report, report_invalid_rules
from surgewatch.sources.documents import parse_controls, parse_rules, read_documents
from surgewatch.sources.events import ACCEPTED_FILTER, REJECTED_FILTER, read_event_files
from surgewatch.sources.tables import Table, table_to_events
from surgewatch.streaming.detector import BreachStream, LoadedRules
from surgewatch.streaming.replay import Feed

_STREAM_SCHEMAS = {"bus": BUS_RECORDS_SCHEMA, "event_stream": EVENTS_SCHEMA}
_FOLDER_SINKS = {
    "alert_table": sinks.alert_table,
    "alert_lines": sinks.alert_lines,
    "alert_messages": sinks.alert_messages,
    "control_table": sinks.control_table,
    "control_lines": sinks.control_lines,
}


class DetectionJob:
    """A detection job configured by a profile. See the README for the profile's sections.

    Bounded sources are processed by the batch operators, and streams by the streaming detector. In both modes,
    a rerun with the same output directory delivers only alerts that have not already been delivered.
    """

    def __init__(self, spark: SparkSession, profile: Mapping[str, Any]) -> None:
        self.spark = spark
        self.profile = profile
        self.output = profile["output"]
        self.settings = Settings(**profile.get("settings", {}))
        self.sinks = {
            name: self._sink(name, **sink_config)
            for name, sink_config in profile["sinks"].items()
        }

    @classmethod
    def from_profile(
        cls, spark: SparkSession, name: str, /, **parameters: str
    ) -> "DetectionJob":
        """Create a job from a built-in profile or a TOML file."""
        return cls(spark, load_profile(name, parameters))

    def run(self, feed: Feed = (), end_of_input: bool = True) -> None:
        """Process all available input. For streaming sources, see `BreachStream.run`."""
        if self.profile["events"]["kind"] in _STREAM_SCHEMAS:
            stream = self.stream()
            stream.run(feed, end_of_input)
            self._apply_closures(
                None if end_of_input else stream.states.progress.arrived_ms
            )
        else:
            self._run_bounded()

    def serve(self) -> None:
        """Run the streaming job indefinitely."""
        self.stream().serve()

    def stream(self) -> BreachStream:
        """Build the detector for a streaming profile, including its state and side tables."""
        match self.profile["events"]:
            case {"kind": kind, "table": table} if kind in _STREAM_SCHEMAS:
                source_df = Table(**table).read(
                    self.spark, _STREAM_SCHEMAS[kind], streaming=True
                )
                return BreachStream(
                    source_df,
                    self.output,
                    self._load,
                    list(self.sinks.values()),
                    self.settings,
                )
        raise ValueError("the profile's [events] do not describe a stream")

    def _bounded_events(self) -> DataFrame:
        match self.profile["events"]:
            case {"kind": "files", "path": path}:
                lines_df = checkpoint(read_event_files(self.spark, path))
                write_report(
                    lines_df.filter(REJECTED_FILTER).drop("eoi_id", "time_ms"),
                    self.output,
                    "rejected_lines",
                )
                return lines_df.filter(ACCEPTED_FILTER)
            case {
                "kind": "table",
                "table": table,
                "source_column": source,
                "time_column": time,
                **span,
            }:
                events_df = filter_usable_events(
                    table_to_events(Table(**table).load(self.spark), source, time)
                )
                from_ms = span.get("from_ms", 0)
                until_ms = span.get("until_ms", MAX_TIME_MS + 1)
                return events_df.filter(
                    events_df["time_ms"].between(from_ms, until_ms - 1)
                )
        raise ValueError("the profile's [events] are of an unknown kind or incomplete")

    def _load(self, arrived_ms: int | None) -> LoadedRules:
        return self._with_controls(self._rules(), arrived_ms)

    def _with_controls(self, rules: RuleBook, arrived_ms: int | None) -> LoadedRules:
        report_invalid_rules(rules, self.output)
        self._apply_closures(arrived_ms)
        refresh_ms = self.settings.refresh_ms or self.settings.window_ms
        return LoadedRules.of(
            rules, self._controls(), self._closures(), refresh_ms=refresh_ms
        )

    def _closures(self) -> DataFrame | None:
        closures_config = self.profile.get("closures")
        return closures_config and Table(**closures_config["table"]).read(
            self.spark, TABLE_SCHEMAS["breach_closures"]
        )

    def _apply_closures(self, until_ms: int | None) -> None:
        """Apply manual closures to this job's control stores, up to and including `until_ms` if it is set."""
        closures_df = self._closures()
        if closures_df is None:
            return
        if until_ms is not None:
            closures_df = closures_df.filter(epoch_millis("closed_at") <= until_ms)
        for sink in self.sinks.values():
            if isinstance(sink, sinks.ControlStoreSink):
                sink.store.close(closures_df)

    def _rules(self) -> RuleBook:
        match self.profile["rules"]:
            case {"kind": "tables", "mappings": mappings, "levels": levels}:
                return RuleBook.from_tables(
                    Table(**mappings).read(
                        self.spark, TABLE_SCHEMAS["stored_mappings"]
                    ),
                    Table(**levels).read(self.spark, TABLE_SCHEMAS["stored_levels"]),
                )
            case {"kind": "files", "path": path, **arguments}:
                parsed = parse_rules(read_documents(self.spark, path), **arguments)
                write_report(parsed.rejected_files, self.output, "rejected_rule_files")
                return RuleBook.from_definitions(parsed.rows)
            case {"kind": "inline", "list": rules}:
                return RuleBook.from_rules(self.spark, [Rule(**rule) for rule in rules])
        raise ValueError("the profile's [rules] are of an unknown kind or incomplete")

    def _controls(self) -> DataFrame | None:
        match self.profile.get("controls"):
            case None:
                return None
            case {"kind": "tables", "controls": controls, "levels": levels}:
                return active_controls(*self._control_tables(controls, levels))
            case {"kind": "files", "path": path, **arguments}:
                parsed = parse_controls(read_documents(self.spark, path), **arguments)
                write_report(
                    parsed.rejected_files, self.output, "rejected_control_files"
                )
                return parsed.rows
            case {"kind": "sink", "name": name}:
                return self.sinks[name].store.active()
        raise ValueError(
            "the profile's [controls] are of an unknown kind or incomplete"
        )

    def _control_tables(
        self, controls: Mapping[str, Any], levels: Mapping[str, Any]
    ) -> tuple[DataFrame, ...]:
        return Table(**controls).read(self.spark, CONTROLS_SCHEMA), Table(
            **levels
        ).read(self.spark, CONTROL_LEVELS_SCHEMA)

    def _sink(
        self, name: str, kind: str, path: str | None = None, **arguments: Any
    ) -> sinks.AlertSink:
        path = path or f"{self.output}/{name}"
        use_alert_time = self.settings.ttl_clock == "arrival"
        if kind == "control_database":
            arguments |= {
                table_key: Table(**arguments[table_key])
                for table_key in ("controls", "levels")
            }
            store = ControlStore.in_database(self.spark, folder=path, **arguments)
            return sinks.ControlStoreSink(store, use_alert_time)
        if kind == "control_store":
            store = ControlStore.in_folder(self.spark, path)
            if "copy_of" in arguments:
                store.seed(*self._control_tables(**arguments["copy_of"]))
            return sinks.ControlStoreSink(store, use_alert_time)
        if kind not in _FOLDER_SINKS:
            raise ValueError(
                f"the profile's sink {name!r} is of the unknown kind {kind!r}"
            )
        if "connector" in arguments:
            arguments["connector"] = Table(**arguments["connector"])
        return _FOLDER_SINKS[kind](self.spark, path, **arguments)

    def _judge(self, events_df: DataFrame) -> DataFrame:
        rules = self._rules()
        context_df = self._with_controls(rules, None).context
        eligible_rules = Lookup(
            context_df.filter("open_since_us IS NULL").select(
                "rule_id", "terms.levels"
            ),
            ["rule_id"],
        )
        bundles_df = bundle_events(events_df, rules.owners)
        if self.settings.ttl_ms is None:
            return detect_breaches(bundles_df, eligible_rules, self.settings.window_ms)
        return detect_episodes(
            bundles_df, eligible_rules, self.settings.window_ms, self.settings.ttl_ms
        )

    def _run_bounded(self) -> None:
        """Append new alerts to a ledger, then write them to every sink under the same batch name.

        Alerts are deduplicated by rule, breach start and level, because episode numbers restart at 1 on each run.
        """
        ledger = BatchFolder(self.spark, f"{self.output}/ledger", ALERTS_SCHEMA)

        def write_to_sinks(batch_name: str) -> None:
            for sink in self.sinks.values():
                sink(ledger.read(batch_name), batch_name)

        # Replay the last batch in case the previous run failed before writing to every sink.
        if next_batch_number := ledger.next_number():
            write_to_sinks(format_batch_name(next_batch_number - 1))
        alerts_df = self._judge(self._bounded_events())
        if new_batch_name := ledger.append_new(
            alerts_df, ["rule_id", "breach_start", "level_no"]
        ):
            write_to_sinks(new_batch_name)
