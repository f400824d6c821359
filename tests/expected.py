"""Brute-force expected results for queries that are sequential or parse JSON, and so have no reference SQL."""

import json
from bisect import bisect_left
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cached_property
from itertools import accumulate
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests import brute_force
from tests.brute_force import HOUR_MS, MAX_TIME_MS

WINDOW_MS = 600_000
DAY_MS = 24 * HOUR_MS


def to_epoch_micros(timestamp):
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def group_times_by_rule(events, rules):
    """Group event times by rule, in ascending order.

    Each event is a tuple ending in (eoi_id, time_ms). `rules` holds valid rules as {id: (sources, levels)}.
    """
    rule_by_source = {
        source: rule_id for rule_id in sorted(rules) for source in rules[rule_id][0]
    }
    return group_by_key(
        sorted(
            (rule_by_source[source], time)
            for *_, source, time in events
            if source in rule_by_source
        )
    )


def evaluate_all_rules(events, rules, window_ms=WINDOW_MS, ttl_ms=None):
    """Evaluate every rule and return its alerts as breach episode rows."""
    return [
        (rule_id, *alert[:-1])
        for rule_id, times in group_times_by_rule(events, rules).items()
        for alert in brute_force.judge(
            times, [level[1:] for level in rules[rule_id][1]], window_ms, ttl_ms
        )
    ]


class InMemoryWarehouse:
    """Warehouse tables loaded into Python lists."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def documents(self, name):
        return [
            row.file_text
            for row in sorted(self.table(name), key=lambda row: row.file_id)
        ]

    @cached_property
    def events(self):
        return [
            (row.arrived_at, row.seq_no, row.eoi_id, row.time_ms)
            for row in self.table("in_events")
            if row.eoi_id is not None and 1 <= (row.time_ms or 0) <= MAX_TIME_MS
        ]

    @cached_property
    def decoded_records(self):
        return [
            (row, *brute_force.decode(row.payload)) for row in self.table("bus_records")
        ]

    @cached_property
    def on_time_bus_events(self):
        valid_events = [
            (row.arrived_at, row.record_no, source, time)
            for row, outcome, source, time in self.decoded_records
            if outcome == "ok"
        ]
        return brute_force.on_time(valid_events, WINDOW_MS)

    @cached_property
    def last_arrival_ms(self):
        return (
            max(to_epoch_micros(row.arrived_at) for row, *_ in self.decoded_records)
            // 1000
        )

    @cached_property
    def closures(self):
        return group_by_key(
            (row.rule_id, to_epoch_micros(row.closed_at))
            for row in self.table("breach_closures")
            if row.closed_at
        )

    @cached_property
    def line_events(self):
        decoded = (
            brute_force.decode(row.line_text) for row in self.table("event_lines")
        )
        return [line for line in decoded if line[0] == "ok"]

    @cached_property
    def stored(self):
        sources = group_by_key(
            (row.rule_id, row.eoi_id) for row in self.table("stored_mappings")
        )
        levels = group_by_key(
            (row.rule_id, (row.level_no, row.event_count, row.duration_ms))
            for row in self.table("stored_levels")
        )
        return {
            rule_id: (sorted(sources[rule_id]), sorted(levels[rule_id]))
            for rule_id in {*sources, *levels}
        }

    @cached_property
    def rules(self):
        return {
            rule_id: rule
            for rule_id, rule in self.stored.items()
            if rule[0] and brute_force.is_valid_rule(rule_id, rule[1])
        }

    @cached_property
    def drafts(self):
        level_fields = {"level": 32, "count": 32, "duration": 32}
        fields = {"id": str, "mapping": [str], "levels": [level_fields]}
        return {
            rule["id"]: (
                sorted(set(rule.get("mapping") or []) - {None}),
                sorted(
                    (
                        tuple(map((level or {}).get, level_fields))
                        for level in rule.get("levels") or []
                    ),
                    key=lambda level: [(value is not None, value) for value in level],
                ),
            )
            for rule in brute_force.parse_document_entries(
                self.documents("definition_files"), "rule", fields
            )
        }

    @cached_property
    def valid_drafts(self):
        return {
            rule_id: rule
            for rule_id, rule in self.drafts.items()
            if brute_force.is_valid_rule(rule_id, rule[1])
        }

    @cached_property
    def file_states(self):
        fields = {"id": str, "breachStart": 64, "breachLevel": 32}
        entries = brute_force.parse_document_entries(
            self.documents("control_files"), "control", fields
        )
        states = (
            (entry["id"], (entry.get("breachStart"), entry.get("breachLevel")))
            for entry in entries
        )
        return {rule_id: state for rule_id, state in states if None not in state}

    @cached_property
    def breached_since(self):
        levels = group_by_key(
            (row.control_id, row.breach_level)
            for row in self.table("stored_control_levels")
        )
        latest_controls = {
            row.rule_id: row
            for row in sorted(
                self.table("stored_controls"), key=lambda row: row.control_id
            )
            if row.control_status == "inprgrs" and row.control_id in levels
        }
        return {
            rule_id: to_epoch_micros(row.created_at)
            for rule_id, row in latest_controls.items()
            if max(levels[row.control_id]) > -1
        }

    def apply(self, records, skip_stored):
        tables = self.table("stored_controls"), self.table("stored_control_levels")
        return brute_force.apply_records(records, *tables, skip_stored)


def decode_bus_records(warehouse):
    return [(row.record_no, *decoded) for row, *decoded in warehouse.decoded_records]


def ingest_event_files(warehouse):
    lines = (
        row for row in warehouse.table("event_lines") if row.line_text.strip(" \t")
    )
    for file_name, decoded in group_by_key(
        (row.file_name, brute_force.decode(row.line_text)) for row in lines
    ).items():
        times = [time for outcome, _, time in decoded if outcome == "ok"]
        sources = {source for outcome, source, _ in decoded if outcome == "ok"}
        time_range = min(times, default=None), max(times, default=None)
        yield file_name, len(times), len(decoded) - len(times), len(
            sources
        ), *time_range


def stream_bus_ingest(warehouse):
    groups = group_by_key(
        ((row.shard_id, outcome), (row.record_no, time))
        for row, outcome, _, time in warehouse.decoded_records
    )
    for (shard, outcome), records in groups.items():
        times = [time for _, time in records if time]
        last_record_no = max(record_no for record_no, _ in records)
        yield shard, outcome, len(records), last_record_no, min(
            times, default=None
        ), max(times, default=None)


def stream_dedup_events(warehouse):
    first_seen = {
        (source, time): record_no
        for _, record_no, source, time in reversed(warehouse.on_time_bus_events)
    }
    return [(*event, record_no) for event, record_no in first_seen.items()]


def shard_lag(warehouse):
    arrival_windows = group_by_key(
        (
            (to_epoch_micros(row.arrived_at) // 1000 // WINDOW_MS + 1) * WINDOW_MS,
            (row.shard_id, time),
        )
        for row, outcome, _, time in warehouse.decoded_records
        if outcome == "ok"
    )
    shard_clocks = {}
    for end_ms in sorted(arrival_windows):
        for shard, time in arrival_windows[end_ms]:
            shard_clocks[shard] = max(time, shard_clocks.get(shard, 0))
        for shard, clock_ms in shard_clocks.items():
            event_count = sum(
                shard == event_shard for event_shard, _ in arrival_windows[end_ms]
            )
            yield end_ms, shard, event_count, clock_ms, end_ms - clock_ms, clock_ms == min(
                shard_clocks.values()
            )


def file_rule_definitions(warehouse):
    return [
        (rule_id, *rule, rule_id in warehouse.valid_drafts)
        for rule_id, rule in warehouse.drafts.items()
    ]


def file_controls(warehouse):
    return [
        (rule_id, start, level, level > -1, level == 0)
        for rule_id, (start, level) in warehouse.file_states.items()
    ]


def import_rule_files(warehouse):
    existing = {
        row.rule_id: warehouse.stored.get(row.rule_id, ([], []))
        for row in warehouse.table("stored_rules")
    }
    merged = {rule_id: ("kept", *rule) for rule_id, rule in existing.items()}
    for rule_id, rule in warehouse.valid_drafts.items():
        if (
            max(map(len, [rule_id, *rule[0]])) <= 8
            and max(count for _, count, _ in rule[1]) <= 32767
        ):
            action = (
                "inserted"
                if rule_id not in existing
                else "unchanged" if existing[rule_id] == rule else "updated"
            )
            merged[rule_id] = action, *rule
    return [(rule_id, *rest) for rule_id, rest in merged.items()]


def export_rule_files(warehouse):
    for rule_id, (sources, levels) in warehouse.rules.items():
        level_dicts = [
            dict(zip(("level", "count", "duration"), level)) for level in levels
        ]
        entry = {"rule": {"id": rule_id, "mapping": sources, "levels": level_dicts}}
        yield rule_id, json.dumps(entry, separators=(",", ":"), ensure_ascii=False)


def rule_source_diff(warehouse):
    old_rules = warehouse.rules
    new_rules = warehouse.valid_drafts
    nulls = (None,) * 4
    yield from (
        (rule_id, "rule_added", "", *nulls)
        for rule_id in new_rules.keys() - old_rules.keys()
    )
    yield from (
        (rule_id, "rule_removed", "", *nulls)
        for rule_id in old_rules.keys() - new_rules.keys()
    )
    for rule_id in old_rules.keys() & new_rules.keys():
        old_sources, new_sources = set(old_rules[rule_id][0]), set(
            new_rules[rule_id][0]
        )
        yield from (
            (rule_id, "source_added", source, *nulls)
            for source in new_sources - old_sources
        )
        yield from (
            (rule_id, "source_removed", source, *nulls)
            for source in old_sources - new_sources
        )
        old_levels, new_levels = (
            {level[0]: level[1:] for level in rules[rule_id][1]}
            for rules in (old_rules, new_rules)
        )
        for level_no in old_levels.keys() | new_levels.keys():
            old_level = old_levels.get(level_no, (None, None))
            new_level = new_levels.get(level_no, (None, None))
            change_type = (
                "added"
                if level_no not in old_levels
                else "removed" if level_no not in new_levels else "changed"
            )
            if old_level != new_level:
                yield rule_id, f"level_{change_type}", str(level_no), old_level[
                    0
                ], new_level[0], old_level[1], new_level[1]


def control_apply(warehouse):
    known_rule_ids = {row.rule_id for row in warehouse.table("stored_rules")}
    log = sorted(
        warehouse.table("control_records"), key=lambda row: (row.emitted_at, row.log_no)
    )
    records = [
        (row.rule_id, row.breach_start, row.breach_level)
        for row in log
        if row.rule_id in known_rule_ids
    ]
    return warehouse.apply(records, skip_stored=True)


def bus_breach_job(warehouse):
    alerts = evaluate_all_rules(warehouse.on_time_bus_events, warehouse.rules)
    return [
        (True, rule_id, *rest)
        for rule_id, _, *rest in alerts
        if rule_id not in warehouse.breached_since
    ]


def simulate_arrival_time_lifecycle(warehouse):
    """Yield (rule_id, alert, fired_ms, closed_us) for each alert; fired_ms is None if it fired at the end of input."""
    events = warehouse.on_time_bus_events
    running_max_times = list(accumulate((event[3] for event in events), max))

    def get_window_close_ms(end_ms):
        closing_index = bisect_left(running_max_times, end_ms + WINDOW_MS)
        return (
            to_epoch_micros(events[closing_index][0]) // 1000
            if closing_index < len(events)
            else None
        )

    def get_evaluation_ms(end_ms):
        return get_window_close_ms(end_ms) or warehouse.last_arrival_ms

    for rule_id, times in group_times_by_rule(events, warehouse.rules).items():
        levels = [level[1:] for level in warehouse.rules[rule_id][1]]
        blocked_since_us = warehouse.breached_since.get(rule_id)
        for alert in brute_force.judge(
            times,
            levels,
            WINDOW_MS,
            DAY_MS,
            blocked_since_us,
            warehouse.closures[rule_id],
            get_evaluation_ms,
        ):
            if alert[1] == 0:
                closed_us = min(
                    (
                        ts
                        for ts in warehouse.closures[rule_id]
                        if ts >= get_evaluation_ms(alert[-1]) * 1000
                    ),
                    default=None,
                )
            yield rule_id, alert, get_window_close_ms(alert[-1]), closed_us


def live_breach_service(warehouse):
    for rule_id, alert, fired_ms, closed_us in simulate_arrival_time_lifecycle(
        warehouse
    ):
        is_closed = (
            closed_us is not None and closed_us // 1000 <= warehouse.last_arrival_ms
        )
        if fired_ms is not None:
            yield rule_id, *alert[:-1], "closed" if is_closed else "inprgrs"


def stream_breach_lifecycle(warehouse):
    for rule_id, alert, fired_ms, closed_us in simulate_arrival_time_lifecycle(
        warehouse
    ):
        episode, level, _, start, end, _, breach_start, _ = alert
        lifecycle_times = (
            fired_ms or warehouse.last_arrival_ms,
            closed_us and closed_us // 1000,
        )
        yield rule_id, episode, level, start, end, breach_start, *lifecycle_times


def slowest_shard_breach_job(warehouse):
    shard_clocks = {row.shard_id: 0 for row, *_ in warehouse.decoded_records}
    on_time = []
    late = []
    min_clocks = []
    record_numbers = []
    for row, outcome, source, time in sorted(
        warehouse.decoded_records, key=lambda r: (r[0].arrived_at, r[0].record_no)
    ):
        if outcome == "ok":
            (
                late
                if (time // WINDOW_MS + 2) * WINDOW_MS <= min(shard_clocks.values())
                else on_time
            ).append((source, time))
            shard_clocks[row.shard_id] = max(shard_clocks[row.shard_id], time)
            min_clocks.append(min(shard_clocks.values()))
            record_numbers.append(row.record_no)
    late = group_times_by_rule(late, warehouse.rules)
    for rule_id, times in group_times_by_rule(on_time, warehouse.rules).items():
        levels = [level[1:] for level in warehouse.rules[rule_id][1]]
        for _, level, _, start, end, _, _, detected_ms in brute_force.judge(
            times, levels, WINDOW_MS
        ):
            closing_record_no = [*record_numbers, None][
                bisect_left(min_clocks, detected_ms + WINDOW_MS)
            ]
            if rule_id not in warehouse.breached_since:
                yield rule_id, level, start, end, closing_record_no, len(late[rule_id])


def database_breach_job(warehouse):
    cutoff_us = to_epoch_micros(datetime(2025, 3, 6))
    stored_levels = group_by_key(
        (row.control_id, row.breach_level)
        for row in warehouse.table("stored_control_levels")
    )
    controls = group_by_key(
        (
            row.rule_id,
            [
                row.breach_start,
                row.control_id,
                row.control_status,
                dict.fromkeys(stored_levels[row.control_id], 0),
            ],
        )
        for row in sorted(
            warehouse.table("stored_controls"), key=lambda row: row.control_id
        )
    )

    def run_job(run_no, events):
        open_levels = {
            key: c[3]
            for key in controls
            for c in controls[key]
            if c[2] == "inprgrs" and c[3]
        }
        suppressed_rule_ids = {
            key for key, levels in open_levels.items() if max(levels) > -1
        }
        for rule_id, _, level_no, *_, breach_start in evaluate_all_rules(
            events, warehouse.rules
        ):
            if rule_id not in suppressed_rule_ids:
                controls[rule_id] += (
                    [[breach_start, -1, "inprgrs", {}]] if level_no == 0 else []
                )
                for control in (
                    control for control in controls[rule_id] if control[2] == "inprgrs"
                ):
                    control[3].setdefault(level_no, run_no)

    run_job(1, [event for event in warehouse.events if event[3] * 1000 < cutoff_us])
    for rule_id, control in (
        (key, control) for key in controls for control in controls[key]
    ):
        if control[2] == "inprgrs" and any(
            control[0] * 1000 <= ts < cutoff_us for ts in warehouse.closures[rule_id]
        ):
            control[2] = "closed"
    run_job(2, [event for event in warehouse.events if event[3] * 1000 >= cutoff_us])
    for rule_id in controls:
        for breach_start, stored_id, status, levels in controls[rule_id]:
            yield from (
                (rule_id, breach_start, stored_id, level, status, run_no)
                for level, run_no in levels.items()
            )


def stream_rule_edit_breaches(warehouse):
    pilot_rules = {
        key: (sources, levels[:1]) for key, (sources, levels) in warehouse.rules.items()
    }
    rule_sets = {
        "pilot": pilot_rules,
        "draft": warehouse.valid_drafts,
        "stored": warehouse.rules,
    }
    rule_lookup = {
        (name, source): key
        for name in rule_sets
        for key in sorted(rule_sets[name])
        for source in rule_sets[name][key][0]
    }
    times = defaultdict(list)
    window_rule_sets = defaultdict(dict)
    for arrived_at, _, source, time in brute_force.on_time(warehouse.events, WINDOW_MS):
        name = list(rule_sets)[
            (arrived_at >= datetime(2025, 3, 4, 12))
            + (arrived_at >= datetime(2025, 3, 7, 12))
        ]
        if (name, source) in rule_lookup:
            times[rule_lookup[name, source]].append(time)
            window_rule_sets[rule_lookup[name, source]].setdefault(
                (time // WINDOW_MS + 1) * WINDOW_MS, name
            )
    for rule_id in times:
        levels = {
            end_ms: [level[1:] for level in rule_sets[name][rule_id][1]]
            for end_ms, name in window_rule_sets[rule_id].items()
        }
        for alert in brute_force.judge(times[rule_id], levels.get, WINDOW_MS):
            yield True, rule_id, *alert[1:6], window_rule_sets[rule_id][alert[-1]]


def backfill_handover_job(warehouse):
    go_live_at = datetime(2025, 3, 5)
    backfill_events = [event for event in warehouse.events if event[0] < go_live_at]
    live_events = [
        event
        for event in brute_force.on_time(warehouse.events, WINDOW_MS)
        if event[0] >= go_live_at
    ]
    handover_ms = max((event[3] for event in backfill_events), default=0) - WINDOW_MS
    for rule_id, times in group_times_by_rule(
        backfill_events + live_events, warehouse.rules
    ).items():
        for alert in brute_force.judge(
            times, [level[1:] for level in warehouse.rules[rule_id][1]], WINDOW_MS
        ):
            yield True, rule_id, *alert[1:6], (
                "backfill" if alert[-1] <= handover_ms else "live"
            )


def file_breach_job(warehouse):
    alerts = evaluate_all_rules(warehouse.line_events, warehouse.valid_drafts, 3000)
    suppressed_rule_ids = {
        rule_id for rule_id, (_, level) in warehouse.file_states.items() if level > -1
    }
    return [
        (True, rule_id, *rest)
        for rule_id, _, *rest in alerts
        if rule_id not in suppressed_rule_ids
    ]


def file_to_store_breach_job(warehouse):
    alerts = evaluate_all_rules(warehouse.line_events, warehouse.rules, 3000)
    records = [
        (alert[0], alert[-1], alert[2])
        for alert in alerts
        if alert[0] not in warehouse.breached_since
    ]
    return warehouse.apply(records, skip_stored=False)


def breach_episodes(warehouse):
    return evaluate_all_rules(warehouse.events, warehouse.rules, ttl_ms=DAY_MS)


def stream_breach_episodes(warehouse):
    return evaluate_all_rules(
        brute_force.on_time(warehouse.events, WINDOW_MS), warehouse.rules, ttl_ms=DAY_MS
    )


def breach_lifecycle_job(warehouse):
    for rule_id, times in group_times_by_rule(
        warehouse.events, warehouse.rules
    ).items():
        levels = [level[1:] for level in warehouse.rules[rule_id][1]]
        blocked_since_us = warehouse.breached_since.get(rule_id)
        for alert in brute_force.judge(
            times,
            levels,
            WINDOW_MS,
            DAY_MS,
            blocked_since_us,
            warehouse.closures[rule_id],
        ):
            yield rule_id, *alert[:-1]


def table_source_breaches(warehouse):
    rules = {
        "errors": (
            ["error"],
            [(0, 3, HOUR_MS), (1, 6, 4 * HOUR_MS), (2, 10, 12 * HOUR_MS)],
        ),
        "traffic": (
            ["click", "view"],
            [(0, 4, HOUR_MS), (1, 8, 2 * HOUR_MS), (2, 12, 24 * HOUR_MS)],
        ),
    }
    events = [
        (row.event_type, to_epoch_micros(row.ts) // 1000)
        for row in warehouse.table("events")
        if row.ts
    ]
    return evaluate_all_rules(
        [event for event in events if event[1] >= 1], rules, ttl_ms=DAY_MS
    )


def rule_change_backtest(warehouse):
    def summarize_alerts(alerts):
        levels = [alert[2] for alert in alerts]
        first_breach_ms = min((alert[-1] for alert in alerts), default=None)
        return levels.count(0), len(levels), max(levels, default=-1), first_breach_ms

    old_alerts, new_alerts = (
        group_by_key(
            (alert[0], alert)
            for alert in evaluate_all_rules(warehouse.events, rules, ttl_ms=DAY_MS)
        )
        for rules in (warehouse.rules, warehouse.valid_drafts)
    )
    for rule_id in {*old_alerts, *new_alerts}:
        yield rule_id, *(
            value
            for pair in zip(
                summarize_alerts(old_alerts[rule_id]),
                summarize_alerts(new_alerts[rule_id]),
            )
            for value in pair
        )


def disjoint_bursts(warehouse):
    for rule_id, times in group_times_by_rule(
        warehouse.events, warehouse.rules
    ).items():
        runs = brute_force.find_disjoint_runs(
            times, *warehouse.rules[rule_id][1][0][1:]
        )
        yield from (
            (rule_id, burst_no, *run) for burst_no, run in enumerate(runs, start=1)
        )


def alert_budget_tuning(warehouse):
    for rule_id, times in group_times_by_rule(
        warehouse.events, warehouse.rules
    ).items():
        _, count, duration = warehouse.rules[rule_id][1][0]
        tuned_count = brute_force.find_min_count_within_budget(
            times, duration, budget=3
        )
        current_runs, tuned_runs = (
            brute_force.find_disjoint_runs(times, size, duration)
            for size in (count, tuned_count)
        )
        yield rule_id, count, len(current_runs), tuned_count, len(tuned_runs)
