"""Structured Streaming jobs over the invoice change topic."""
