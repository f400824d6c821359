-- Every run of consecutive events that meets its rule's level 0.
WITH ranked AS (
    SELECT rule_id, time_ms, event_count, duration_ms,
           row_number() OVER (PARTITION BY rule_id ORDER BY time_ms) AS place
    FROM $mapped_events JOIN stored_levels USING (rule_id)
    WHERE level_no = 0
)
SELECT a.rule_id, a.event_count::INT AS event_count, a.time_ms AS start_ms, z.time_ms AS end_ms
FROM ranked a JOIN ranked z ON z.rule_id = a.rule_id AND z.place = a.place + a.event_count - 1
WHERE z.time_ms - a.time_ms <= a.duration_ms
