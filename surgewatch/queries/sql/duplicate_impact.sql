WITH judged(unit, rule_id, time_ms, window_ms) AS (
    SELECT 'raw', rule_id, time_ms, 600000 FROM $mapped_events
    UNION ALL
    SELECT 'clean', rule_id, time_ms, 600000 FROM (SELECT DISTINCT rule_id, eoi_id, time_ms FROM $mapped_events)
), alerts AS $fired_levels
SELECT rule_id, level_no,
       CASE WHEN b.unit IS NULL THEN 'raw_only' WHEN a.unit IS NULL THEN 'clean_only'
            WHEN a.start_ms = b.start_ms AND a.end_ms = b.end_ms THEN 'same' ELSE 'moved' END AS verdict,
       a.start_ms AS raw_start_ms, a.end_ms AS raw_end_ms,
       b.start_ms AS clean_start_ms, b.end_ms AS clean_end_ms
FROM (SELECT * FROM alerts WHERE unit = 'raw') a
FULL JOIN (SELECT * FROM alerts WHERE unit = 'clean') b USING (rule_id, level_no)
