"""Readers and writers: log topic, JSON-lines files, snapshots, index hits, sinks."""
