SELECT true AS breached, rule_id, level_no, event_count, start_ms, end_ms, span_ms FROM $live_alerts
