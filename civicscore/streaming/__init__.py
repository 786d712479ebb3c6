"""Structured Streaming jobs over the ballot-record and registration change feeds."""
