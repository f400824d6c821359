WITH judged(unit, rule_id, time_ms, window_ms) AS (
    SELECT 'sole', rule_id, time_ms, 600000 FROM $mapped_events
    UNION ALL
    SELECT 'shared', rule_id, time_ms, 600000 FROM $usable_events
    JOIN stored_mappings USING (eoi_id) JOIN $valid_rules USING (rule_id)
), alerts AS $fired_levels
SELECT rule_id, level_no,
       CASE WHEN b.unit IS NULL THEN 'sole_only' WHEN a.unit IS NULL THEN 'shared_only'
            WHEN a.start_ms = b.start_ms AND a.end_ms = b.end_ms THEN 'same' ELSE 'moved' END AS verdict,
       a.start_ms AS sole_start_ms, a.end_ms AS sole_end_ms,
       b.start_ms AS shared_start_ms, b.end_ms AS shared_end_ms
FROM (SELECT * FROM alerts WHERE unit = 'sole') a
FULL JOIN (SELECT * FROM alerts WHERE unit = 'shared') b USING (rule_id, level_no)
WHERE verdict <> 'same'
