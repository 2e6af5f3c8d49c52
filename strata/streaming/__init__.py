"""Structured Streaming jobs over the status feed and the fetched API pages."""
