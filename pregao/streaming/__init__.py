"""Structured Streaming versions of the silver clean, the page manifest and monthly totals."""
