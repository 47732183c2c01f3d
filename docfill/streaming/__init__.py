"""Structured Streaming versions of the invoice feeds, writing to an
idempotent change log."""
