WITH delays AS (SELECT unnest([3000, 60000, 600000, 3600000])::BIGINT AS delay_ms),
events AS (SELECT * FROM $arrival_clocks LEFT JOIN $rule_lookup USING (eoi_id))
SELECT delay_ms, count(seq_no) AS late_total,
       count(seq_no) / (SELECT greatest(count(*), 1) FROM events) AS late_share,
       count(rule_id) AS mapped_late, count(DISTINCT rule_id) AS rules_hit
FROM delays LEFT JOIN events ON (time_ms // delay_ms + 1) * delay_ms <= clock_ms - delay_ms
GROUP BY delay_ms
