"""Structured Streaming jobs over the departure, arrival and booking-request feeds."""
