WITH spellings AS (
    SELECT eoi_id, translate(trim(eoi_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM (SELECT eoi_id FROM in_events UNION SELECT eoi_id FROM stored_mappings)
), unmapped AS (
    SELECT eoi_id, count(*) AS event_total, min(time_ms) AS first_ms, max(time_ms) AS last_ms
    FROM $usable_events ANTI JOIN $rule_lookup USING (eoi_id)
    GROUP BY eoi_id
)
SELECT unmapped.*,
       CASE WHEN eoi_id IN (SELECT eoi_id FROM stored_mappings) THEN 'invalid_rule'
            WHEN folded IN (SELECT folded FROM spellings JOIN stored_mappings USING (eoi_id)) THEN 'misspelt'
            ELSE 'unknown' END AS reason
FROM unmapped JOIN spellings USING (eoi_id)
