-- Each usable event with the rule that the store gave its source at the start of its hour of arrival.
WITH events AS (SELECT *, date_trunc('hour', arrived_at) AS reloaded_at FROM $usable_events),
valid AS (
    SELECT reloaded_at, rule_id
    FROM (SELECT DISTINCT reloaded_at FROM events) JOIN stored_levels ON created_at <= reloaded_at
    WHERE rule_id <> 'undefined'
    GROUP BY reloaded_at, rule_id
    HAVING min(level_no) = 0 AND max(level_no) = count(*) - 1
       AND min(event_count) >= 1 AND min(duration_ms) >= 0
), owners AS (
    SELECT reloaded_at, eoi_id, max(rule_id) AS rule_id
    FROM valid JOIN stored_mappings USING (rule_id)
    WHERE created_at <= reloaded_at
    GROUP BY reloaded_at, eoi_id
)
SELECT seq_no, eoi_id, time_ms, epoch_ms(reloaded_at) AS refresh_ms, coalesce(rule_id, 'undefined') AS rule_id
FROM events LEFT JOIN owners USING (reloaded_at, eoi_id)
