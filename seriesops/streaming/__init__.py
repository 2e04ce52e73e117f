"""Structured Streaming jobs: bar landing, request scoring and question answering as streams."""
