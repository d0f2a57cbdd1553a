"""Tests for the `fleet_alarms` package."""
