"""Structured Streaming jobs. Every job keeps its progress in a checkpoint folder passed by the
caller, so a stopped and restarted query neither repeats nor skips records."""
