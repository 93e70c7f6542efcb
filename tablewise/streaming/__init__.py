"""Structured Streaming jobs over loan lines as landed files arrive."""
