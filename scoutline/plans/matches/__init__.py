"""Queries on mappings, events, rosters, hits and log quality."""
