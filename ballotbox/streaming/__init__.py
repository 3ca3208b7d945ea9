"""Structured Streaming jobs: live counts, changelog publication, live results, ledger."""
