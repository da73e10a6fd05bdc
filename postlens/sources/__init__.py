"""Readers and writers for input tables, per-dataset files, stored results and web resources."""
