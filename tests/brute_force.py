"""Brute-force reference implementations on Python lists, written for clarity rather than speed."""

import json
from bisect import bisect_left
from itertools import groupby

MAX_TIME_MS = 253402300799999
HOUR_MS = 3_600_000


def judge(
    times,
    levels,
    window_ms,
    ttl_ms=None,
    blocked_since_us=None,
    closures_us=None,
    clock=lambda end_ms: end_ms,
):
    """Evaluate one rule window by window and return its alerts.

    `levels` is a list of (count, duration) pairs, or a function that returns them for a window's end time.
    If `closures_us` is given, an expired breach blocks the rule until a closure is picked up on the hour. `clock`
    maps a window's end time to its evaluation time. Each alert is a tuple
    (episode_no, level_no, event_count, start_ms, end_ms, span_ms, breach_start, detected_ms).
    """
    alerts, buffered_times, top_level, breach_start, episode_no, opened_ms, fired_ms = (
        [],
        [],
        -1,
        None,
        0,
        None,
        None,
    )
    for end_ms, window_times in groupby(
        sorted(times), lambda time: (time // window_ms + 1) * window_ms
    ):
        now_ms, active_levels = clock(end_ms), (
            levels(end_ms) if callable(levels) else levels
        )
        if (
            breach_start is not None
            and ttl_ms is not None
            and now_ms - fired_ms >= ttl_ms
        ):
            buffered_times, top_level, breach_start = [], -1, None
            blocked_since_us = None if closures_us is None else opened_ms * 1000
        if blocked_since_us is not None:
            if not any(
                blocked_since_us <= closure_us <= now_ms // HOUR_MS * HOUR_MS * 1000
                for closure_us in closures_us
            ):
                continue
            blocked_since_us = None
        buffered_times += window_times
        for level_no, (count, duration) in enumerate(active_levels):
            if level_no <= top_level or (level_no > 0 and breach_start is None):
                continue
            starts = range(len(buffered_times) - count + 1)
            for start in starts if level_no == 0 else starts[:1]:
                first_ms = buffered_times[start]
                last_ms = buffered_times[start + count - 1]
                if last_ms - first_ms <= duration:
                    if level_no == 0:
                        episode_no = episode_no + 1
                        breach_start = first_ms
                        opened_ms = now_ms
                    top_level, fired_ms = level_no, now_ms
                    alerts.append(
                        (
                            episode_no,
                            level_no,
                            count,
                            first_ms,
                            last_ms,
                            last_ms - first_ms,
                            breach_start,
                            end_ms,
                        )
                    )
                    break
        cutoff_ms = (
            end_ms - active_levels[0][1] if breach_start is None else breach_start
        )
        buffered_times = [time for time in buffered_times if time >= cutoff_ms]
    return alerts


def find_disjoint_runs(times, count, duration):
    """Return (start, end) for each greedily selected, non-overlapping run. `times` must be ascending."""
    runs, start = [], 0
    while start + count <= len(times):
        if times[start + count - 1] - times[start] <= duration:
            runs.append((times[start], times[start + count - 1]))
            start += count
        else:
            start += 1
    return runs


def find_min_count_within_budget(times, duration, budget):
    """Return the smallest event count that yields at most `budget` disjoint runs. `times` must be ascending."""
    counts = range(1, len(times) + 2)
    return counts[
        bisect_left(
            counts,
            True,
            key=lambda count: len(find_disjoint_runs(times, count, duration)) <= budget,
        )
    ]


def on_time(events, window_ms):
    """Return the events (arrived_at, seq_no, eoi_id, time_ms) that are not late, in arrival order."""
    on_time_events, clock_ms = [], 0
    for event in sorted(events):
        if (event[3] // window_ms + 2) * window_ms > clock_ms:
            on_time_events.append(event)
        clock_ms = max(clock_ms, event[3])
    return on_time_events


def parse_object(text):
    """Parse `text` as a single standard JSON object, returning None if it is anything else."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def decode(text):
    """Decode a payload into (outcome, eoi_id, time_ms)."""
    payload = parse_object(
        text.decode("utf-8", "replace") if isinstance(text, bytes) else text
    )
    if payload is None:
        return "malformed", None, None
    if not isinstance(payload.get("eoiId"), str):
        return "bad_id", None, None
    if type(payload.get("time")) is not int or not 1 <= payload["time"] <= MAX_TIME_MS:
        return "bad_time", None, None
    return "ok", payload["eoiId"], payload["time"]


def matches_schema(value, schema):
    """Return whether a JSON value matches a schema made of dicts, one-element lists, `str` and integer bit widths."""
    if value is None:
        return True
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            matches_schema(value.get(name), schema[name]) for name in schema
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            matches_schema(item, schema[0]) for item in value
        )
    if schema is str:
        return isinstance(value, str)
    return type(value) is int and -(2 ** (schema - 1)) <= value < 2 ** (schema - 1)


def parse_document_entries(texts, entry_key, fields):
    """Yield the entries that have an id from all documents that match the schema, in order."""
    for document in map(parse_object, texts):
        if document is not None and matches_schema(
            document, {f"{entry_key}s": [{entry_key: fields}]}
        ):
            entries = (
                (wrapper or {}).get(entry_key) or {}
                for wrapper in document.get(f"{entry_key}s") or []
            )
            yield from (entry for entry in entries if entry.get("id") is not None)


def is_valid_rule(rule_id, levels):
    """Return whether a rule is valid, given its levels as sorted (level_no, count, duration) tuples."""
    return (
        rule_id != "undefined"
        and len(levels) > 0
        and all(None not in level for level in levels)
        and all(
            level_no == i and count >= 1 and duration >= 0
            for i, (level_no, count, duration) in enumerate(levels)
        )
    )


def apply_records(records, controls, control_levels, skip_stored):
    """Apply ordered (rule_id, breach_start, level) records; return the level rows of the open controls."""
    stored_keys = {(control.rule_id, control.breach_start) for control in controls}
    stored_levels = {}
    for row in control_levels:
        stored_levels.setdefault(row.control_id, {})[row.breach_level] = False
    open_controls = {}
    for control in controls:
        if control.control_status == "inprgrs":
            entry = (
                control.breach_start,
                control.control_id,
                stored_levels.get(control.control_id, {}),
            )
            open_controls.setdefault(control.rule_id, []).append(entry)
    for rule_id, breach_start, level in dict.fromkeys(records):
        if level == 0 and not (skip_stored and (rule_id, breach_start) in stored_keys):
            open_controls.setdefault(rule_id, []).append((breach_start, -1, {}))
        for _, _, levels in open_controls.get(rule_id, []):
            levels.setdefault(level, True)
    return [
        (rule_id, breach_start, stored_id, level, is_new)
        for rule_id, entries in open_controls.items()
        for breach_start, stored_id, levels in entries
        for level, is_new in levels.items()
    ]
