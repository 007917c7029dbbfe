"""Batch jobs that read stored tables and write tables, models and reports."""
