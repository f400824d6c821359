SELECT refresh_ms, routed.rule_id, count(*) AS event_total,
       count(*) FILTER (routed.rule_id <> coalesce(latest.rule_id, 'undefined')) AS stale_total
FROM $hourly_routes routed LEFT JOIN $rule_lookup latest USING (eoi_id)
GROUP BY refresh_ms, routed.rule_id
