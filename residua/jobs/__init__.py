"""Batch jobs that read from input paths and write to output directories. Every job is safe to rerun."""
