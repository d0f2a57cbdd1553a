SELECT vin, event_name, start_ts - offset_ms AS start_ts, end_ts - offset_ms AS end_ts, offset_ms, n_hits, start_mileage
FROM episodes
JOIN (
    SELECT vin, CASE WHEN len(leads) >= 10 AND abs(middle) > 5000
                      AND 4 * len(list_filter(leads, lambda ms: abs(ms - middle) <= 1000)) >= 3 * len(leads)
                     THEN middle ELSE 0 END AS offset_ms
    FROM (
        SELECT *, leads[(len(leads) + 1) // 2] AS middle
        FROM (SELECT vin, list_sort(list(ts - received_ts)) AS leads FROM valid_rows GROUP BY vin)
    )
) USING (vin)
