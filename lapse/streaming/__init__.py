"""Streaming jobs: log attribution, running user totals, de-duplication, current sessions."""
