"""Structured Streaming versions of the batch jobs, reading from file sources."""
