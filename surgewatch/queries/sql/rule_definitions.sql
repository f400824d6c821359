SELECT rule_id, list(eoi_id ORDER BY eoi_id) AS mapping, levels
FROM stored_mappings JOIN $valid_rules USING (rule_id)
GROUP BY rule_id, levels
