WITH findings AS (
    SELECT control_id, 'no_levels' AS finding
    FROM stored_controls ANTI JOIN stored_control_levels USING (control_id)
    UNION
    SELECT control_id, 'no_level_zero'
    FROM stored_control_levels GROUP BY control_id HAVING bool_and(breach_level <> 0)
    UNION
    SELECT control_id, 'unknown_level'
    FROM stored_controls c JOIN stored_control_levels USING (control_id)
    ANTI JOIN stored_levels l ON l.rule_id = c.rule_id AND level_no = breach_level
    UNION
    SELECT control_id, 'duplicate'
    FROM stored_controls QUALIFY control_id > min(control_id) OVER (PARTITION BY rule_id, breach_start)
    UNION
    SELECT control_id, 'superseded'
    FROM stored_controls WHERE control_status = 'inprgrs'
    QUALIFY control_id < max(control_id) OVER (PARTITION BY rule_id)
    UNION
    SELECT control_id, 'odd_status' FROM stored_controls WHERE control_status NOT IN ('inprgrs', 'closed')
)
SELECT control_id, finding, rule_id FROM findings JOIN stored_controls USING (control_id)
