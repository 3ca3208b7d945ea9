"""Readers for the election tables, message logs and catalogues, and the matching sinks."""
