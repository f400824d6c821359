SELECT * FROM $breach_events
