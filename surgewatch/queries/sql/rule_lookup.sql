SELECT eoi_id, max(rule_id) AS rule_id, count(*) AS claimants
FROM stored_mappings JOIN $valid_rules USING (rule_id)
GROUP BY eoi_id
