WITH judged AS (
    SELECT 0 AS unit, rule_id, time_ms, 600000 AS window_ms
    FROM $hourly_routes JOIN $valid_rules USING (rule_id) ANTI JOIN $late_events USING (seq_no)
)
SELECT true AS breached, rule_id, level_no, event_count, start_ms, end_ms, span_ms FROM $fired_levels
