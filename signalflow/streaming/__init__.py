"""Streaming query execution and payload-agnostic streaming jobs."""
