"""Reusable DataFrame transformations that perform no I/O other than checkpointing."""
