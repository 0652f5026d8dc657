"""Readers for landed Excel, CSV and JSON extracts with explicit schemas."""
