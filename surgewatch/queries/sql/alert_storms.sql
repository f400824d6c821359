WITH touched AS (
    SELECT *, unnest(generate_series(start_ms // 600000, end_ms // 600000)) * 600000 AS window_start_ms
    FROM $breach_intervals
), coverage AS (
    SELECT window_start_ms, instant_ms, count(*) AS rules
    FROM (SELECT DISTINCT window_start_ms, greatest(start_ms, window_start_ms) AS instant_ms FROM touched)
    JOIN touched USING (window_start_ms)
    WHERE instant_ms BETWEEN start_ms AND end_ms
    GROUP BY window_start_ms, instant_ms
    QUALIFY row_number() OVER (PARTITION BY window_start_ms ORDER BY rules DESC, instant_ms) = 1
)
SELECT window_start_ms, count(DISTINCT rule_id) AS rule_total,
       count(*) FILTER (start_ms >= window_start_ms) AS started_total, rules AS peak_rules, instant_ms AS peak_ms
FROM touched JOIN coverage USING (window_start_ms)
GROUP BY window_start_ms, rules, instant_ms
