"""Structured Streaming jobs over uploaded lines arriving in a landing folder."""
