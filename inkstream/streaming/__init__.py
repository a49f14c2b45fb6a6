"""Structured Streaming jobs. Each stores its tables and streaming checkpoint under a single output folder."""
