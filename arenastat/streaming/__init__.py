"""Structured Streaming versions of the daily jobs and live monitors."""
