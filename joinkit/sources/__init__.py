"""Readers and writers: stored tables, CSV files, count lines and landed CSV lines."""
