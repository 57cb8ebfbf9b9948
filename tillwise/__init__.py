"""Retail analytics on PySpark: from raw ERP exports to loyalty, demand and recommendations."""

__version__ = "0.1.0"
