"""Billing data ingestion, corrections, validation and pricing."""
