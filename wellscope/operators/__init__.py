"""Operators of the wellscope package."""
