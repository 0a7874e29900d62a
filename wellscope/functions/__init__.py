"""Functions of the wellscope package."""
