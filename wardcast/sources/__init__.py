"""Readers and writers for study tables, CSV exports, reports and saved models."""
