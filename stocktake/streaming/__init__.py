"""Structured Streaming versions of the report's latest-time and cycle columns."""
