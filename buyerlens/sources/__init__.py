"""Readers and writers for tables, snapshot partitions, models and job state."""
