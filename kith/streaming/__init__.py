"""Structured Streaming jobs: word counts, run log, adjacency validation, lookups, corpus and graph."""
