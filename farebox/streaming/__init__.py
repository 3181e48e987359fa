"""Structured Streaming jobs over the ticket table and its change feed."""
