"""Output tables with atomic writes, and scratch storage for intermediate results."""
