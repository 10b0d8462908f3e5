"""Readers for the landed raw tables, flattened payloads and stored tables."""
