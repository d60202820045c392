"""Incremental and streaming processing of arriving sales lines."""
