SELECT rule_id, level_no, '0' AS partition_key,
       json_object('breached', breached, 'id', rule_id, 'level', level_no, 'count', event_count,
                   'start', start_ms, 'end', end_ms, 'duration', span_ms)::VARCHAR AS message
FROM $breach_events
