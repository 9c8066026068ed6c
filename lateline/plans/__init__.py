"""Batch jobs that read tables, apply the operators, then write and verify the results."""
