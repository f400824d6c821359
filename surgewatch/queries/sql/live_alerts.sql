-- The levels that fire when late events are dropped.
WITH judged AS (SELECT 0 AS unit, rule_id, time_ms, 600000 AS window_ms FROM $on_time_events)
SELECT * FROM $fired_levels
