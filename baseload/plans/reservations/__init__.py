"""Existing reservations and top-up recommendations."""
