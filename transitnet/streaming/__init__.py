"""Structured Streaming ingestion with exactly-once sinks."""
