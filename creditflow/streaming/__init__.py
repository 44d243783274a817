"""Structured Streaming jobs: scoring requests and CSV landings as they arrive."""
