SELECT *, end_ms - start_ms AS span_ms
FROM $qualifying_runs
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY start_ms, end_ms) = 1
