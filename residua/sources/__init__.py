"""Schemas, readers and writers. Paths can be on any file system accessible to Spark."""
