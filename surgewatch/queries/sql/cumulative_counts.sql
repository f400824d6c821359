-- Each rule's distinct event times, with the events at that time and up to it.
SELECT rule_id, time_ms, count(*) AS event_total,
       (sum(count(*)) OVER (PARTITION BY rule_id ORDER BY time_ms))::BIGINT AS so_far
FROM $mapped_events
GROUP BY rule_id, time_ms
