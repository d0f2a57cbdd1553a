SELECT event_name, count(*) AS n_returns, avg(quiet_ms) AS mean_quiet_ms,
       list_sort(list(quiet_ms))[(count(*) + 1) // 2] AS median_quiet_ms,
       list_sort(list(km) FILTER (km IS NOT NULL))[(count(km) + 1) // 2] AS median_km
FROM (
    SELECT a.event_name, b.start_ts - a.end_ts AS quiet_ms,
           CASE WHEN 0 < a.start_mileage AND a.start_mileage <= b.start_mileage AND b.start_mileage < 1e7
                THEN b.start_mileage - a.start_mileage END AS km
    FROM episodes a JOIN episodes b ON b.vin = a.vin AND b.event_name = a.event_name AND b.start_ts = a.next_start_ts
)
GROUP BY event_name
