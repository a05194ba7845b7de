"""Readers and writers for tables and raw file formats."""
