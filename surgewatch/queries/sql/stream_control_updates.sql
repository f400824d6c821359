SELECT rule_id, level_no AS breach_level, breach_start, start_ms AS alert_start_ms
FROM $live_alerts
WHERE rule_id NOT IN (SELECT rule_id FROM $active_controls WHERE breached)
