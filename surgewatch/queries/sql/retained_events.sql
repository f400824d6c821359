WITH events AS (
    SELECT rule_id, time_ms, start_ms IS NOT NULL AS breached,
           coalesce(start_ms, (max(time_ms) OVER (PARTITION BY rule_id) // 600000 + 1) * 600000 - duration_ms)
               AS cutoff_ms
    FROM $mapped_events JOIN stored_levels USING (rule_id) LEFT JOIN $first_level_breach USING (rule_id)
    WHERE level_no = 0
)
SELECT rule_id, breached, cutoff_ms, count(*) FILTER (time_ms >= cutoff_ms) AS retained_total,
       min(time_ms) FILTER (time_ms >= cutoff_ms) AS first_ms,
       max(time_ms) FILTER (time_ms >= cutoff_ms) AS last_ms
FROM events
GROUP BY rule_id, breached, cutoff_ms
