WITH live AS $live_alerts, whole AS $breach_events
SELECT rule_id, level_no,
       CASE WHEN live.start_ms IS NULL THEN 'inserted' WHEN whole.start_ms IS NULL THEN 'deleted'
            WHEN live.start_ms = whole.start_ms AND live.end_ms = whole.end_ms THEN 'unchanged'
            ELSE 'updated' END AS action,
       live.start_ms AS old_start_ms, live.end_ms AS old_end_ms, whole.start_ms, whole.end_ms
FROM live FULL JOIN whole USING (rule_id, level_no)
