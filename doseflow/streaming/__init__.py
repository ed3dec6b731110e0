"""Structured Streaming versions of the incremental jobs, with exactly-once sinks."""
