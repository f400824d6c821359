-- Mapped events that arrived while their window was open.
SELECT * FROM $mapped_events ANTI JOIN $late_events USING (seq_no)
