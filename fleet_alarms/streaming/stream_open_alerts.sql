SELECT open_seq AS seq, event_name, vin, start_ts, start_mileage, subsystem, severity, model_name
FROM arrival_episodes LEFT JOIN alarm_catalog USING (event_name) LEFT JOIN vehicles USING (vin)
