"""Plans of the wellscope package."""
