SELECT rule_id, breach_start, breach_level, epoch_us(emitted_at) // 1000 AS since_ms
FROM control_records
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY breach_start DESC, breach_level DESC, emitted_at) = 1
