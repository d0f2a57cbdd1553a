SELECT vin, event_name, min(ts) FILTER (flag = 1) AS start_ts, max(ts) FILTER (flag = 1) AS end_ts,
       count(*) FILTER (flag = 1) AS n_rows, max(ts) FILTER (flag = 0) AS cleared_ts
FROM (
    SELECT *, count_if(flag = 0) OVER (PARTITION BY vin, event_name ORDER BY ts DESC, seq DESC) AS zeros_ahead
    FROM flag_values WHERE flag IN (0, 1)
)
GROUP BY vin, event_name, zeros_ahead
HAVING n_rows >= 50 AND end_ts - start_ts > 86400000
