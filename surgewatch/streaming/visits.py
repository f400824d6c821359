"""The stateful per-rule step of streaming detection: each breach tracker evaluates its closed windows in order."""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surgewatch.schemas import LEVELS_TYPE
from surgewatch.settings import Settings
from surgewatch.streaming.watch import (
    BREACH_TRACKER_SCHEMA,
    Level,
    TimestampCounts,
    BreachTracker,
)

# The levels that a window is evaluated against, and the name of their rule set.
RULE_CONFIG_TYPE = f"struct<levels: {LEVELS_TYPE}, rule_set: string>"
# A breach's first `count` events end at `until_ms`. Later windows are in the `far` partitions from `version` onward.
RECENT_HISTORY_TYPE = "struct<count: int, until_ms: bigint, version: bigint>"
EVALUATED_RULES_SCHEMA = (
    f"rule_id string, watch struct<{BREACH_TRACKER_SCHEMA}>, near {RECENT_HISTORY_TYPE}, current_terms {RULE_CONFIG_TYPE}, fired array<struct<"
    "episode_no int, level_no int, event_count int, start_ms bigint, end_ms bigint, breach_start bigint, "
    "detected_ms bigint, fired_ms bigint, closing_seq_no bigint, rule_set string>>"
)

_ARRAY_COLUMNS = ("times", "copies", "ranks", "window_ends", "moments")


@dataclass(frozen=True)
class EvaluationPass:
    """A single evaluation pass over all rules.

    Attributes:
        version: The state version that this pass produces.
        closed_until_ms: The end of the last closed window.
        now_ms: The TTL clock time after this pass; a lower bound for all later evaluation times.
        unreported_after_ms: Breaches opened in later windows are not yet in the loaded controls and are treated as
            open. None if controls are ignored.
    """

    settings: Settings
    version: int
    closed_until_ms: int
    now_ms: int
    unreported_after_ms: int | None

    def judge(self, rules: DataFrame) -> DataFrame:
        """Evaluate each rule and return rows with schema `EVALUATED_RULES_SCHEMA`.

        `rules` has one row per rule with its state, context, timestamp counts and windows to evaluate.
        """
        schema = StructType.fromDDL(EVALUATED_RULES_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def evaluate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = zip(
                    *(_split_list_array(batch[name]) for name in _ARRAY_COLUMNS),
                    strict=True,
                )
                rows = batch.drop_columns([*_ARRAY_COLUMNS, "closers"]).to_pylist()
                results = map(self._judge_rule, rows, arrays, batch["closers"])
                yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

        return rules.mapInArrow(evaluate_batches, schema)

    def _judge_rule(
        self, rule: dict, arrays: tuple[np.ndarray, ...], closing_seq_nos: pa.ListScalar
    ) -> dict:
        times, counts, ranks, window_ends, eval_times = arrays
        timestamp_counts = TimestampCounts(times, counts, ranks if len(ranks) else None)
        tracker = BreachTracker(**rule["watch"] or {})
        window_configs = {
            window["window_end_ms"]: _parse_rule_config(window["terms"])
            for window in rule["older_terms"]
        }
        current_config = _parse_rule_config(rule["terms"])
        ttl_ms = self.settings.ttl_ms
        alerts = []
        for window_idx, (end_ms, now_ms) in enumerate(
            zip(window_ends.tolist(), eval_times.tolist(), strict=True)
        ):
            if tracker.is_live(now_ms, ttl_ms) or tracker.arm(
                end_ms - self.settings.window_ms,
                end_ms,
                now_ms,
                self._control_is_open(rule, tracker, now_ms),
            ):
                levels, rule_set = window_configs.get(end_ms, current_config)
                for alert in tracker.visit(timestamp_counts, levels, end_ms, now_ms):
                    metadata = {
                        "fired_ms": now_ms,
                        "closing_seq_no": closing_seq_nos[window_idx].as_py(),
                        "rule_set": rule_set,
                    }
                    alerts.append(alert._asdict() | metadata)
        if not tracker.is_live(self.now_ms, ttl_ms):
            tracker.expire(self.closed_until_ms)

        history = (
            None
            if tracker.breach_start is None or any(a["level_no"] == 0 for a in alerts)
            else rule["near"]
        )
        if tracker.breach_start is not None and len(window_ends):
            max_count = max(
                level.event_count
                for levels, _ in (current_config, *window_configs.values())
                for level in levels
            )
            if history is None or max_count > history["count"]:
                until_ms = timestamp_counts.nth_time(tracker.breach_start, max_count)
                history = until_ms and {
                    "count": max_count,
                    "until_ms": until_ms,
                    "version": self.version,
                }
        state = {
            "watch": vars(tracker),
            "near": history,
            "current_terms": rule["terms"],
        }
        return {"rule_id": rule["rule_id"], **state, "fired": alerts}

    def _control_is_open(self, rule: dict, tracker: BreachTracker, now_ms: int) -> bool:
        """Return whether the loaded control, or the control for the rule's latest breach, is still open."""
        opened_us = [] if rule["open_since_us"] is None else [rule["open_since_us"]]
        check_last_breach = (
            tracker.episode_no > 0 and self.unreported_after_ms is not None
        )
        if check_last_breach and tracker.opened_window_ms > self.unreported_after_ms:
            opened_us.append(tracker.opened_ms * 1000)
        if not opened_us:
            return False
        closures = rule["closures"] or []
        closure_idx = bisect_left(closures, max(opened_us), key=itemgetter("closed_us"))
        return (
            closure_idx == len(closures) or closures[closure_idx]["reload_ms"] > now_ms
        )


def _parse_rule_config(config: dict | None) -> tuple[list[Level], str | None]:
    return (
        ([Level(**level) for level in config["levels"]], config["rule_set"])
        if config
        else ([], None)
    )


def _split_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    return np.split(list_array.values.to_numpy(), list_array.offsets.to_numpy())[1:-1]
