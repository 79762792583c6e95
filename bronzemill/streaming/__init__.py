"""Structured Streaming ingestion into the same tables as the batch jobs."""
