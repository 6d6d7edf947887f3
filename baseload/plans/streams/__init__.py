"""Streaming jobs run as backfills over the stored tables."""
