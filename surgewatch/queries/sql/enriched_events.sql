SELECT seq_no, eoi_id, time_ms, coalesce(rule_id, 'undefined') AS rule_id, coalesce(levels, []) AS levels,
       coalesce(breach_start, -1) AS breach_start, coalesce(breach_level, -1) AS breach_level,
       coalesce(breached, false) AS breached
FROM $usable_events
LEFT JOIN $rule_lookup USING (eoi_id)
LEFT JOIN $valid_rules USING (rule_id)
LEFT JOIN $active_controls USING (rule_id)
