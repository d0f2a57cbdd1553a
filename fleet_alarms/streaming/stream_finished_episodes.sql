WITH counted AS (SELECT * FROM telemetry WHERE seq IN (SELECT seq FROM punctual_rows))
SELECT * FROM (
    WITH telemetry AS (SELECT * FROM counted)
    SELECT vin, event_name, start_ts, end_ts, duration_ms, n_hits, start_mileage
    FROM ($shared_terms SELECT * FROM episodes)
    QUALIFY end_ts + 15000 <= max(end_ts) OVER () - 600000
)
