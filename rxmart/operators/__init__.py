"""Conformance, dimensions, facts, snapshots, derived measures, checks and table sinks."""
