"""Structured Streaming jobs over the delivery, correction and scoring feeds."""
