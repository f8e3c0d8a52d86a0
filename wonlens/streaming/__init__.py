"""Structured Streaming jobs: CSV intake as files land, running monthly and group totals."""
