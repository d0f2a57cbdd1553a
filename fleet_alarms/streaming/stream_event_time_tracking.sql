WITH counted AS (SELECT * FROM telemetry WHERE seq IN (SELECT seq FROM punctual_rows))
SELECT * FROM (
    WITH telemetry AS (SELECT * FROM counted)
    SELECT vin, event_name, start_ts, end_ts, status, start_mileage, trigger_ts
    FROM ($shared_terms SELECT * FROM change_log)
)
