SELECT * EXCLUDE (received_ts) FROM line_telemetry
