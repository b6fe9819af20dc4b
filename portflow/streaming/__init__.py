"""Structured Streaming jobs over the arrivals feed as deliveries land."""
