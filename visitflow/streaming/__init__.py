"""Structured Streaming jobs whose stored results do not depend on arrival order."""
