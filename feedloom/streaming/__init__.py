"""Structured Streaming jobs over the chunk log: reply assembly per session and
per-minute delivery counts, both with bounded state."""
