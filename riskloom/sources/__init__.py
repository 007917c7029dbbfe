"""Readers and writers for source tables, incoming CSV files, stored models and reports."""
