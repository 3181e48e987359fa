"""Reusable DataFrame operators: deduplication, top-k, sequences, guards, merges."""
