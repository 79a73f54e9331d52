"""Incremental versions of batch jobs on Structured Streaming."""
