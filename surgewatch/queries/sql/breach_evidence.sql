SELECT rule_id, level_no, eoi_id, count(*) AS event_total,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_id, level_no) AS share, min(time_ms) AS first_ms,
       row_number() OVER (PARTITION BY rule_id, level_no ORDER BY count(*) DESC, eoi_id) = 1 AS is_top
FROM $breach_events JOIN $mapped_events USING (rule_id)
WHERE time_ms BETWEEN start_ms AND end_ms
GROUP BY rule_id, level_no, eoi_id
