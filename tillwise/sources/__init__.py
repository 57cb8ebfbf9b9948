"""Data sources and sinks: ERP tables, CSV exports, scratch storage and the warehouse."""
