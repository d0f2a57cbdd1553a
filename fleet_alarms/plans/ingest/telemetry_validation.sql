SELECT epoch_ms(received_ts)::DATE AS received_day,
       CASE WHEN vin IS NULL THEN 'no_vin' WHEN ts IS NULL THEN 'no_time' WHEN ts <= 956678797000 THEN 'too_early'
            WHEN ts >= 10000000000000 THEN 'too_late' WHEN len(alarms) = 0 THEN 'no_alarm' ELSE 'alarm' END AS verdict,
       count(*) AS n_rows, count(DISTINCT vin) AS n_vins, min(seq) AS first_seq
FROM all_rows
GROUP BY ALL
