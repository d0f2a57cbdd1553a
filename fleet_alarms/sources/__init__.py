"""Data sources and sinks: input tables, live feeds, replays and persisted results."""
