SELECT l.rule_id, level_no, start_ms AS breach_start, l.event_count::INT AS event_count, count(*) AS observed,
       count(*) >= l.event_count AS reached, list(time_ms ORDER BY time_ms)[l.event_count] AS end_ms
FROM $first_level_breach b
JOIN stored_levels l ON l.rule_id = b.rule_id AND level_no > 0
JOIN $mapped_events e ON e.rule_id = b.rule_id AND time_ms BETWEEN start_ms AND start_ms + duration_ms
GROUP BY l.rule_id, level_no, start_ms, l.event_count
