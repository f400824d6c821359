-- Each usable event with the greatest event time among those that arrived before it.
SELECT *
FROM $usable_events
JOIN (
    SELECT seq_no,
           max(time_ms) OVER (ORDER BY arrived_at, seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS clock_ms
    FROM (SELECT DISTINCT * FROM $usable_events)
) USING (seq_no)
