"""Structured Streaming jobs over bus messages (files here, Kafka or a bus in production)."""
