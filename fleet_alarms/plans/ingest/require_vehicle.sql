SELECT * FROM telemetry WHERE vin IS NOT NULL
