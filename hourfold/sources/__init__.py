"""Readers and writers: stored tables, log files, the raw tier and tier snapshots."""
