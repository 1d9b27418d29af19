"""Structured Streaming jobs: each has a settings class and a ``start_*`` function."""
