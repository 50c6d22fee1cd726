"""Batch jobs that write their results to locations chosen by the caller."""
