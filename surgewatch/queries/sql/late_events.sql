SELECT seq_no, eoi_id, time_ms, (time_ms // 600000 + 1) * 600000 AS window_end_ms,
       clock_ms - 600000 AS watermark_ms
FROM $arrival_clocks
WHERE window_end_ms <= watermark_ms
