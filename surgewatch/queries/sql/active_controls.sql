SELECT rule_id, control_id, breach_start, breach_level,
       breach_level > -1 AS breached, breach_level = 0 AS is_first
FROM stored_controls JOIN stored_control_levels USING (control_id)
WHERE control_status = 'inprgrs'
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY control_id DESC, breach_level DESC) = 1
