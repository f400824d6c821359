WITH judged AS (SELECT eoi_id AS unit, rule_id, time_ms, 600000 AS window_ms FROM $mapped_events)
SELECT unit AS eoi_id, true AS breached, rule_id, level_no, event_count, start_ms, end_ms, span_ms
FROM $fired_levels
