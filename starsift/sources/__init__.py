"""Readers and writers for tables, CSV files, topics and saved models."""
