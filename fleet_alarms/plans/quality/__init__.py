"""Data quality jobs for the telemetry feed."""
