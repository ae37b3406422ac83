"""Structured Streaming jobs. Each one tolerates late-arriving and duplicate rows."""
