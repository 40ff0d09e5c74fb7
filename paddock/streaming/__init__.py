"""Structured Streaming jobs over the provider's runner feed."""
