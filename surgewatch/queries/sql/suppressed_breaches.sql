SELECT rule_id, level_no, start_ms, end_ms, control_id IS NOT NULL AS suppressed, control_id,
       breach_level AS open_level, coalesce(level_no > breach_level, false) AS hides_escalation
FROM $breach_events LEFT JOIN (SELECT * FROM $active_controls WHERE breached) USING (rule_id)
