WITH counts AS $cumulative_counts,
moments AS (SELECT *, time_ms + duration_ms AS until_ms FROM counts JOIN stored_levels USING (rule_id)),
peaks AS (
    SELECT m.rule_id, m.level_no, c.so_far - m.so_far + m.event_total AS total, m.time_ms
    FROM moments m ASOF JOIN counts c ON c.rule_id = m.rule_id AND m.until_ms >= c.time_ms
    QUALIFY row_number() OVER (PARTITION BY m.rule_id, m.level_no ORDER BY total DESC, m.time_ms) = 1
)
SELECT rule_id, level_no, event_count::INT AS event_count, coalesce(total, 0) AS peak_total,
       time_ms AS peak_start_ms, event_count - peak_total AS headroom
FROM stored_levels JOIN $rule_definitions USING (rule_id) LEFT JOIN peaks USING (rule_id, level_no)
