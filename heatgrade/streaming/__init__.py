"""Structured Streaming jobs that process uploaded files incrementally."""
