WITH trials AS (
    SELECT rule_id, scale_pct, ceil(event_count::INT * scale_pct / 100)::INT AS event_count
    FROM (SELECT *, unnest([50, 100, 150, 200, 400]) AS scale_pct FROM stored_levels WHERE level_no = 0)
    JOIN $rule_definitions USING (rule_id)
)
SELECT t.rule_id, scale_pct, event_count, min(time_ms) AS first_hit_ms,
       count(DISTINCT time_ms // 600000) AS hit_windows
FROM trials t LEFT JOIN $sliding_counts s ON s.rule_id = t.rule_id AND trailing_total >= event_count
GROUP BY t.rule_id, scale_pct, event_count
