SELECT event_name,
       row_number() OVER (PARTITION BY event_name ORDER BY duration_ms DESC, start_ts, open_seq)::INT AS place,
       vin, start_ts, end_ts, duration_ms, start_mileage
FROM episodes
QUALIFY place <= 10
