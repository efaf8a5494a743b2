"""Idempotent batch jobs that write their results. Locations are passed as arguments."""
