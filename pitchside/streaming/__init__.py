"""Structured Streaming jobs: landed match files and squad edits as streams."""
