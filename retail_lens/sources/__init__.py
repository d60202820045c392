"""Readers and writers for the input tables and CSV extracts."""
