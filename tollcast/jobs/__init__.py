"""Batch jobs that read and write caller-specified tables. Each job is safe to rerun."""
