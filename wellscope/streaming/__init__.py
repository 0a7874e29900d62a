"""Streaming of the wellscope package."""
