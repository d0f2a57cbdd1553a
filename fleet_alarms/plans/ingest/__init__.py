"""Jobs that decode, cast, validate and deduplicate vehicle telemetry."""
