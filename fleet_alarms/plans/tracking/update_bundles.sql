SELECT vin, trigger_ts, trigger_seq, count(*)::INT AS n_updates,
       string_agg(concat_ws(',', event_name, status, start_ts, end_ts), ';' ORDER BY place, start_ts) AS updates
FROM change_log JOIN alarm_names USING (event_name)
GROUP BY vin, trigger_ts, trigger_seq
