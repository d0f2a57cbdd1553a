SELECT seq, epoch_ms(received_ts)::DATE AS received_day,
       CASE WHEN object IS NULL THEN 'malformed' WHEN vin IS NULL THEN 'no_vin'
            WHEN ts > 956678797000 AND ts < 10000000000000 THEN 'accepted' ELSE 'bad_time' END AS verdict,
       vin, ts, CASE WHEN verdict = 'accepted' THEN len(list_filter(flags, lambda flag: flag = 1))::INT END AS n_alarms
FROM decoded_lines
