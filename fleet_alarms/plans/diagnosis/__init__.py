"""Jobs that correlate a vehicle's alarms with each other and with its other telemetry."""
