SELECT control_id, c.rule_id, if(closure_id IS NULL, control_status, 'closed') AS control_status, closure_id,
       (epoch_us(closed_at) - epoch_us(created_at)) // 1000 AS open_ms
FROM stored_controls c
LEFT JOIN breach_closures r ON r.rule_id = c.rule_id AND c.control_status = 'inprgrs' AND closed_at >= created_at
QUALIFY row_number() OVER (PARTITION BY control_id ORDER BY closed_at, closure_id) = 1
