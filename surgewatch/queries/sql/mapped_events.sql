SELECT seq_no, eoi_id, time_ms, rule_id FROM $usable_events JOIN $rule_lookup USING (eoi_id)
