WITH marked AS (
    SELECT *, coalesce(start_ms > lag(end_ms) OVER (PARTITION BY rule_id ORDER BY start_ms, end_ms), true) AS opens
    FROM (SELECT DISTINCT * FROM $qualifying_runs)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY rule_id ORDER BY start_ms, end_ms) AS interval_no FROM marked
), intervals AS (
    SELECT rule_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms FROM numbered GROUP BY rule_id, interval_no
)
SELECT rule_id, start_ms, end_ms, count(*) AS event_total
FROM intervals JOIN $mapped_events USING (rule_id)
WHERE time_ms BETWEEN start_ms AND end_ms
GROUP BY rule_id, start_ms, end_ms
