"""Structured Streaming jobs over the register feed."""
