"""Structured Streaming jobs over arriving health-survey delivery files."""
