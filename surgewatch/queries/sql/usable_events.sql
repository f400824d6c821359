-- Archived events with a source and a plausible time.
SELECT * FROM in_events WHERE eoi_id IS NOT NULL AND time_ms BETWEEN 1 AND 253402300799999
