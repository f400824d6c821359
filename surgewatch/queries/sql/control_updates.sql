WITH judged AS (SELECT 0 AS unit, rule_id, time_ms, 600000 AS window_ms FROM $mapped_events)
SELECT rule_id, level_no AS breach_level, breach_start, level_no = 0 AS is_first, detected_ms
FROM $fired_levels
