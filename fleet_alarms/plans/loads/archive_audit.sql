WITH counted AS (
    SELECT vin, event_name, start_ts,
           (count(*) FILTER (status = 1) = 0)::BIGINT AS no_open,
           count(*) FILTER (status = 1) - 1 AS repeated_open,
           count(*) FILTER (status = 0) - 1 AS repeated_close,
           count(*) FILTER (status = 2 AND closed_before) AS timeout_after_close,
           count(DISTINCT end_ts) FILTER (status <> 1) - 1 AS changed_end,
           count(*) FILTER (end_ts < start_ts) AS negative_duration
    FROM (
        SELECT *, bool_or(status = 0)
                  OVER (PARTITION BY vin, event_name, start_ts ORDER BY bundle_seq, place) AS closed_before
        FROM archived_updates
    )
    GROUP BY vin, event_name, start_ts
)
SELECT * FROM counted
UNPIVOT (
    n_cases FOR defect IN (no_open, repeated_open, repeated_close, timeout_after_close, changed_end, negative_duration)
)
WHERE n_cases > 0
