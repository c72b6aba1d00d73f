"""Structured Streaming jobs. Results are independent of micro-batch boundaries and restarts."""
