WITH received AS (SELECT *, row_number() OVER (ORDER BY received_ts, seq) AS turn FROM telemetry)
SELECT * FROM (
    WITH telemetry AS (SELECT * REPLACE (turn AS seq) FROM received)
    SELECT * FROM (
        $shared_terms
        SELECT e.vin, event_name, opener.seq AS open_seq, start_ts, end_ts, start_mileage,
               last_record.received_ts + 900000 AS due_ts, due_ts >= (SELECT max(received_ts) FROM all_rows) AS after_feed
        FROM tracked_episodes e
        JOIN received opener ON opener.turn = e.open_seq
        JOIN (
            SELECT * FROM arrivals QUALIFY lead(after_silence, 1, true) OVER (PARTITION BY vin ORDER BY seq)
        ) last_record ON last_record.vin = e.vin AND last_record.seq >= e.open_seq
        WHERE status IS DISTINCT FROM 0
        QUALIFY row_number() OVER (PARTITION BY e.open_seq, event_name ORDER BY last_record.seq) = 1
    )
)
