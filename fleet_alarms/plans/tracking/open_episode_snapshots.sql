WITH snapshots AS (
    SELECT vin, snapshot_ts, max(ts) AS last_hit_ts
    FROM (SELECT *, (ts + 3599999) // 3600000 * 3600000 AS snapshot_ts FROM hits)
    WHERE snapshot_ts - ts <= 900000 AND snapshot_ts <= (SELECT max(ts) FROM hits)
    GROUP BY vin, snapshot_ts
)
SELECT snapshot_ts, s.vin, event_name, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hits
FROM snapshots s JOIN numbered_hits h ON h.vin = s.vin AND h.ts <= snapshot_ts
GROUP BY snapshot_ts, s.vin, event_name, episode_no, last_hit_ts
HAVING last_hit_ts <= end_ts + 15000
