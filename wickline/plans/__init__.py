"""Batch jobs that read and write stored tables."""
