"""Joins, row numbering and intermediate tables that preserve parallelism under data skew."""
