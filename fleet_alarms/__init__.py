"""Derive alarm episodes from vehicle telemetry with Spark batch and streaming jobs."""

from fleet_alarms.model import ALARMS, CLOSED, OPEN, TIMED_OUT, TrackingRules

__all__ = ["ALARMS", "CLOSED", "OPEN", "TIMED_OUT", "TrackingRules"]
