"""Capacity usage by series and hour."""
