"""Anchor jobs over a generic timestamped event log."""
