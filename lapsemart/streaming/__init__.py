"""Structured Streaming jobs that load incoming files into warehouse tables exactly once."""
