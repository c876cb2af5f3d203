"""Readers and writers: typed CSV-born tables, text lines, JSON Lines, JSON sinks."""
