SELECT rule_id, time_ms // 600000 * 600000 AS window_start_ms, window_start_ms + 600000 AS window_end_ms,
       count(*) AS event_total, min(time_ms) AS first_ms, max(time_ms) AS last_ms
FROM $on_time_events
GROUP BY rule_id, window_start_ms
