WITH first_arrivals AS (
    SELECT time_ms // 600000 * 600000 AS window_start_ms, min(epoch_us(arrived_at) // 1000) AS arrived_ms
    FROM $usable_events
    GROUP BY window_start_ms
)
SELECT rule_id, level_no, end_ms, detected_ms AS window_end_ms, min(arrived_ms) AS released_ms,
       released_ms - end_ms AS latency_ms
FROM $live_alerts LEFT JOIN first_arrivals ON window_start_ms >= detected_ms + 600000
GROUP BY rule_id, level_no, end_ms, detected_ms
