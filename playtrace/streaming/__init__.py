"""Structured Streaming versions of the job's outputs."""
