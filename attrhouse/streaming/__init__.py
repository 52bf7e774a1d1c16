"""Structured Streaming loads of the warehouse tables."""
