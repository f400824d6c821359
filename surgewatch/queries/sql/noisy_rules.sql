WITH monthly AS (
    SELECT date_trunc('month', c.created_at)::DATE AS month_start, rule_id,
           count(DISTINCT breach_start) AS breaches,
           count(DISTINCT breach_start) FILTER (breach_level > 0) AS escalated
    FROM stored_controls c LEFT JOIN stored_control_levels USING (control_id)
    GROUP BY month_start, rule_id
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY breaches DESC, escalated DESC, rule_id))::INT
           AS rank_no,
       rule_id, rule_desc, breaches, escalated
FROM monthly LEFT JOIN stored_rules USING (rule_id)
QUALIFY rank_no <= 20
