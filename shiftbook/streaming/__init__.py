"""Structured Streaming jobs: the inbox folder read as a file stream."""
