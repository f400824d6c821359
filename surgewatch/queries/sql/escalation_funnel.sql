WITH reached AS (
    SELECT date_trunc('month', c.created_at)::DATE AS month_start, breach_level,
           list(breach_level) OVER (PARTITION BY control_id) AS levels,
           floor((epoch_us(l.created_at) - epoch_us(c.created_at)) / 1000)::BIGINT AS wait_ms
    FROM stored_controls c JOIN stored_control_levels l USING (control_id)
)
SELECT month_start, breach_level, count(*) AS reached,
       count(*) FILTER (breach_level = list_max(levels)) AS stopped,
       count(*) FILTER (breach_level > 0 AND NOT list_contains(levels, breach_level - 1)) AS jumped,
       list(wait_ms ORDER BY wait_ms)[(count(*) + 1) // 2] AS median_wait_ms
FROM reached
GROUP BY month_start, breach_level
