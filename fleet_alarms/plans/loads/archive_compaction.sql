SELECT vin, event_name, start_ts, nullif(u.end_ts, -999) AS end_ts, status,
       nullif(u.start_mileage, -999) AS start_mileage,
       nullif(u.end_ts, -999) - start_ts AS duration_ms, bundle_seq,
       count(*) OVER (PARTITION BY vin, event_name, start_ts) AS n_updates
FROM (SELECT *, row_number() OVER (ORDER BY bundle_seq, place) AS sent FROM archived_updates) u
QUALIFY row_number() OVER (PARTITION BY vin, event_name, start_ts ORDER BY status = 1, if(status = 1, -sent, sent)) = 1
