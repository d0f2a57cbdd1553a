SELECT vin, count(*) AS n_records, count(*) FILTER (behind_ms > 0) AS n_behind,
       greatest(max(behind_ms), 0) AS max_behind_ms,
       list_sort(list(received_ts - ts))[(count(*) + 1) // 2] AS median_delay_ms
FROM (SELECT *, max(ts) OVER (PARTITION BY vin ORDER BY seq) - ts AS behind_ms FROM alarm_rows)
GROUP BY vin
