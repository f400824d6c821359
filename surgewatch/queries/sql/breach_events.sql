WITH judged AS (SELECT 0 AS unit, rule_id, time_ms, 600000 AS window_ms FROM $mapped_events)
SELECT true AS breached, rule_id, level_no, event_count, start_ms, end_ms, span_ms FROM $fired_levels
