"""Structured Streaming jobs over arriving loan applications."""
