"""Structured Streaming jobs over scoring requests and payments."""
