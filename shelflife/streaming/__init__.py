"""Structured Streaming jobs over the sale-line and stock-movement feeds."""
