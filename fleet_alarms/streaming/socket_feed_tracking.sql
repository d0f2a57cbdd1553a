-- A replay takes less than the idle time, as if all lines had been received at once.
WITH telemetry AS (SELECT * REPLACE (0 AS received_ts) FROM line_telemetry)
SELECT * FROM ($shared_terms SELECT * FROM live_change_log)
