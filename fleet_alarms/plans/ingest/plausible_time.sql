SELECT * FROM telemetry WHERE ts > 956678797000 AND ts < 10000000000000
