"""Readers and writers: declared-schema tables, adjacency text, book files and text sinks."""
