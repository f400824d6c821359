SELECT rule_id, level_no, event_count::INT AS event_count, duration_ms,
       coalesce(breach_level, -1) AS open_level,
       level_no = min(level_no) OVER (PARTITION BY rule_id) AS is_next
FROM stored_levels JOIN $rule_definitions USING (rule_id) LEFT JOIN $active_controls USING (rule_id)
WHERE level_no > coalesce(breach_level, -1)
