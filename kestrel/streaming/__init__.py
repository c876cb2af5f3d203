"""Structured Streaming jobs over line streams: running and windowed word counts, topic output."""
