-- Rules whose levels are numbered from 0 without gaps and have sound limits.
SELECT rule_id,
       list({'level_no': level_no, 'event_count': event_count::INT, 'duration_ms': duration_ms}
            ORDER BY level_no) AS levels
FROM stored_levels
WHERE rule_id <> 'undefined'
GROUP BY rule_id
HAVING min(level_no) = 0 AND max(level_no) = count(*) - 1 AND min(event_count) >= 1 AND min(duration_ms) >= 0
