WITH traffic AS (
    SELECT rule_id, count(DISTINCT eoi_id) AS sources, count(*) AS events, max(time_ms) AS last_ms,
           max(gap_ms) AS longest_gap_ms
    FROM (
        SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY rule_id ORDER BY time_ms) AS gap_ms
        FROM $mapped_events
    )
    GROUP BY rule_id
)
SELECT rule_id,
       (SELECT count(*) FROM stored_mappings m WHERE m.rule_id = r.rule_id) AS mapped_sources,
       (SELECT count(*) FROM $rule_lookup o WHERE o.rule_id = r.rule_id) AS owned_sources,
       coalesce(sources, 0) AS active_sources, coalesce(events, 0) AS event_total, last_ms, longest_gap_ms
FROM stored_rules r LEFT JOIN traffic USING (rule_id)
