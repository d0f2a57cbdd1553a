WITH earlier_rows AS (SELECT * FROM telemetry WHERE received_ts < epoch_ms(TIMESTAMP '2025-03-17')),
earlier_episodes AS (
    WITH telemetry AS (SELECT * FROM earlier_rows)
    SELECT * FROM ($shared_terms SELECT * FROM episodes)
)
SELECT vin, event_name, start_ts,
       CASE WHEN o.n_hits IS NULL THEN 'insert' WHEN n.n_hits IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       o.end_ts AS old_end_ts, o.n_hits AS old_n_hits, n.end_ts AS new_end_ts, n.n_hits AS new_n_hits
FROM earlier_episodes o FULL JOIN episodes n USING (vin, event_name, start_ts)
WHERE o.end_ts IS DISTINCT FROM n.end_ts OR o.n_hits IS DISTINCT FROM n.n_hits
