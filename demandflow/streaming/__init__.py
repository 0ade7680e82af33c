"""Structured Streaming jobs and the idempotent table merge they write through."""
