"""Readers and writers: text inputs, event logs, metric CSVs, models and stored tables."""
