"""Structured Streaming jobs: listing loads and staged documents read as they
arrive, with checkpoints so a stopped job resumes without losing or repeating
work."""
