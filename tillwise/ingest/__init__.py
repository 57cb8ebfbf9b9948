"""Ingest raw CSV exports into typed tables: inference, validation, loading and change detection."""
