"""Readers and writers for input tables, landed vendor files, logs and reports."""
