"""Sinks: the raw zone, compaction and the published table."""
