"""Structured Streaming jobs that keep document facts current from a document stream."""
