"""Structured Streaming jobs over the click feed and arriving monthly loads."""
