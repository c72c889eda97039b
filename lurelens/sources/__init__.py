"""Readers and writers for logs, events, models and results."""
