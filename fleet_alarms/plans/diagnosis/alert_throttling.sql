WITH RECURSIVE notices AS (
    SELECT vin, event_name, min(start_ts) AS notice_ts, 1::BIGINT AS notice_no FROM episodes GROUP BY vin, event_name
    UNION ALL
    SELECT vin, event_name, min(start_ts), notice_no + 1 FROM notices JOIN episodes USING (vin, event_name)
    WHERE start_ts > notice_ts + 900000
    GROUP BY vin, event_name, notice_no
)
SELECT vin, event_name, notice_ts AS start_ts, notice_no, count(*) - 1 AS n_suppressed
FROM notices JOIN episodes e USING (vin, event_name)
WHERE e.start_ts BETWEEN notice_ts AND notice_ts + 900000
GROUP BY vin, event_name, notice_ts, notice_no
