"""Structured Streaming jobs: change-log replication, continuous cleaning of
the trip feed and windowed failure alerts."""
