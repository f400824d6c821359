WITH ids AS (
    SELECT rule_id FROM stored_rules
    UNION SELECT rule_id FROM stored_mappings
    UNION SELECT rule_id FROM stored_levels
), faults AS (
    SELECT rule_id, 'reserved_id' AS fault FROM ids WHERE rule_id = 'undefined'
    UNION SELECT rule_id, 'no_levels' FROM ids ANTI JOIN stored_levels USING (rule_id)
    UNION SELECT rule_id, 'no_mapping' FROM ids ANTI JOIN stored_mappings USING (rule_id)
    UNION SELECT rule_id, 'bad_count' FROM stored_levels WHERE event_count < 1
    UNION SELECT rule_id, 'bad_duration' FROM stored_levels WHERE duration_ms < 0
    UNION SELECT rule_id, 'level_numbers' FROM stored_levels
          GROUP BY rule_id HAVING min(level_no) <> 0 OR max(level_no) <> count(*) - 1
)
SELECT rule_id, fault, fault <> 'no_mapping' AS invalid FROM faults
