"""Readers for access record sources: CSV deliveries, JSON documents and Parquet tables."""
