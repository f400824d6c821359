SELECT rule_id, time_ms // 600000 * 600000 AS window_start_ms, count(*) AS event_total,
       list({'time_ms': time_ms, 'eoi_id': eoi_id} ORDER BY time_ms, eoi_id) AS buffer
FROM $mapped_events
GROUP BY rule_id, window_start_ms
