WITH judged(unit, rule_id, time_ms, window_ms) AS (
    SELECT 'wide', rule_id, time_ms, 600000 FROM $mapped_events
    UNION ALL
    SELECT 'narrow', rule_id, time_ms, 3000 FROM $mapped_events
), alerts AS $fired_levels
SELECT rule_id, level_no,
       CASE WHEN b.unit IS NULL THEN 'wide_only' WHEN a.unit IS NULL THEN 'narrow_only'
            WHEN a.start_ms = b.start_ms AND a.end_ms = b.end_ms THEN 'same' ELSE 'moved' END AS verdict,
       a.start_ms AS wide_start_ms, a.end_ms AS wide_end_ms,
       b.start_ms AS narrow_start_ms, b.end_ms AS narrow_end_ms
FROM (SELECT * FROM alerts WHERE unit = 'wide') a
FULL JOIN (SELECT * FROM alerts WHERE unit = 'narrow') b USING (rule_id, level_no)
