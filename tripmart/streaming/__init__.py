"""Structured Streaming versions of the staging job."""
