"""Jobs that turn telemetry into episodes and their change log."""
