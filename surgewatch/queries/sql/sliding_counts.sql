WITH counts AS $cumulative_counts,
moments AS (
    SELECT *, time_ms - duration_ms AS from_ms FROM counts JOIN stored_levels USING (rule_id) WHERE level_no = 0
)
SELECT m.rule_id, m.time_ms, m.so_far - coalesce(c.so_far, 0) AS trailing_total,
       trailing_total >= m.event_count AS over_limit
FROM moments m ASOF LEFT JOIN counts c ON c.rule_id = m.rule_id AND m.from_ms > c.time_ms
