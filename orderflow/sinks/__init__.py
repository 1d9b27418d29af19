"""Output sinks. Writes to file-backed sinks are atomic and idempotent."""
